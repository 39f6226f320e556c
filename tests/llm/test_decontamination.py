"""Tests for benchmark contamination detection, checked against brute-force n-gram matching."""

import random
import re

import pytest
from pyspark.sql.functions import size, split

from skyripple.llm.decontamination import find_contamination, winnow
from tests.builders import collect_column, make_df
from tests.llm.builders import (
    ASCII_LOWER,
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "hit_spans", "items", "contaminated")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_overlaps(rows, items):
    for row in rows:
        words, hit_positions, matched_ids = tokenize(row["text"]), set(), set()
        for item_id, text in items:
            item_words = tokenize(text)
            width = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[n : n + width])
                for n in range(len(item_words) - width + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + width]) in ngrams:
                    hit_positions |= set(range(start, start + width))
                    matched_ids |= {item_id} - {None}
        boundaries = sorted(
            hit_positions ^ {position + 1 for position in hit_positions}
        )
        yield row | {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "hit_spans": [
                {"start": a, "end": b}
                for a, b in zip(boundaries[::2], boundaries[1::2])
            ],
            "items": sorted(map(str, matched_ids)),
            "contaminated": bool(hit_positions),
        }


def assert_matches_reference(spark, rows, items, **settings):
    item_rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    benchmark = make_df(spark, "item_id long, text string", item_rows)
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = sorted_tuples(
        find_contamination(docs, with_conflicting_columns(benchmark), **settings),
        *RESULT_COLUMNS,
    )
    assert actual == sorted_tuples(
        list(brute_force_overlaps(rows, items)), *RESULT_COLUMNS
    )
    return {doc_id: n_hit for doc_id, _, n_hit, *_ in actual}


def test_detects_ten_word_overlap_but_not_nine(spark):
    item = random_text("item", 60).split()
    texts = [
        " ".join([random_text(n, n, "hjw"), *item[n : n + 10 - n % 2], "end"])
        for n in range(50)
    ]
    texts += [", ".join(item).upper(), "la " * 40, f"{random_text('repeated', 30)} É"]
    items = [
        (2, " ".join(item)),
        (10, " ".join(item[:15])),
        (2, " ".join(item)),
        (3, "La-" * 12),
    ]
    items += [(None, random_text("repeated", 12)), (4, None), (5, "?!")]
    items.append((6, random_text("long", 30_000)[-999:]))
    hits = assert_matches_reference(
        spark, make_document_rows(texts) + edge_case_documents(), items
    )
    assert [hits[n] for n in range(53)] == [10, 0] * 25 + [60, 40, 12]


@pytest.mark.parametrize("k", [3, 6])
def test_matches_reference_for_varied_item_lengths_with_three_word_vocabulary(
    spark, oversized, k
):
    oversized(1000)
    rng = random.Random(k)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B", "é"], [10, 6, 1], k=n_words))

    items = [
        (1, "É"),
        (2, "é é"),
        *((n, make_text(n)) for n in (3, 5, 6, 7, 9, 10, 11, 30)),
    ]
    assert_matches_reference(
        spark,
        make_document_rows([make_text(n % 40) for n in range(300)] + ["a É"]),
        items,
        k=k,
    )


def test_empty_benchmark_yields_no_contamination(spark):
    assert assert_matches_reference(spark, make_document_rows(["one two"]), []) == {
        0: 0
    }


def test_winnowing_density_is_about_two_over_w_plus_one(spark):
    docs = make_documents_df(spark, make_document_rows([random_text(0, 6000)]))
    fingerprint_counts = docs.select(size(winnow(split("text", " "), 6, 5)).alias("n"))
    assert collect_column(fingerprint_counts, "n") == [pytest.approx(2000, rel=0.05)]
