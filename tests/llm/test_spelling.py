"""Tests for spelling variant grouping, checked against a brute-force single-edit search."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from skyripple.llm.spelling import (
    generate_candidate_pairs,
    count_words,
    group_variants,
    explode_words,
)
from tests.builders import collect_dicts, make_df
from tests.llm.builders import (
    ASCII_LOWER,
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    with_conflicting_columns,
)


def brute_force_corrections(counts):
    alphabet = {"", *"".join(counts)}

    def find_neighbours(word):
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        return counts.keys() & {
            word[:pos] + char + word[pos + n :] for pos, char, n in edits
        } - {word}

    neighbours = {word: find_neighbours(word) for word in counts}
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = best if counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in sorted(counts.items())
    ]


def latin_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER))


def table(spark, word_counts):
    return make_df(
        spark,
        "word string, n long",
        [{"word": word, "n": n} for word, n in word_counts],
    )


def rows_of(df):
    return [tuple(row.values()) for row in collect_dicts(df, "word")]


@pytest.mark.parametrize(
    ("max_pairs", "group_rows"), [(10**9, None), (1, None), (200, 50)]
)
def test_groups_are_independent_of_bucket_splitting(
    spark, oversized, max_pairs, group_rows
):
    if group_rows:
        oversized(group_rows)
    rng = random.Random(0)
    words = ("".join(rng.choices("abé😀", k=rng.randrange(10))) for _ in range(4000))
    counts = {word: 2 ** rng.randrange(5) for word in words}
    variants_df = group_variants(table(spark, counts.items()), max_pairs=max_pairs)
    assert rows_of(variants_df) == brute_force_corrections(counts)


def test_handles_ties_dominance_chains_and_invalid_rows(spark):
    word_counts = [
        ("house", 20),
        ("house", 20),
        ("éouse", 40),
        ("mouse", 20),
        ("mouses", 10),
    ]
    word_counts += [
        ("mousses", 6),
        ("omuse", 1),
        (None, 9),
        ("louse", None),
        ("rouse", 0),
    ]
    assert rows_of(
        group_variants(with_conflicting_columns(table(spark, word_counts)))
    ) == [
        ("house", None, "house", 40, 2, None),
        ("mouse", "house", "house", 20, 3, 40),
        ("mouses", "mouse", "house", 10, 2, 20),
        ("mousses", None, "mousses", 6, 1, None),
        ("omuse", None, "omuse", 1, 0, None),
        ("éouse", None, "éouse", 40, 2, None),
    ]


def test_compares_megabyte_words_without_truncation(spark):
    word = "".join(random.Random(0).choices("abcé", k=2**20))
    one_edit = ["x" + word[1:], word + "x", word[:700_000] + word[700_001:]]
    two_edits = ["yy" + word[2:], word[:-9] + "zz" + word[-8:]]
    word_counts = [(word, 9), *((candidate, 1) for candidate in one_edit + two_edits)]
    is_variant = {
        row[0]: row[1] == word
        for row in rows_of(group_variants(table(spark, word_counts)))
    }
    assert [is_variant[candidate] for candidate in one_edit + two_edits] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_candidate_count_scales_linearly_for_words_with_shared_prefix(spark):
    def count_candidates(n):
        rng = random.Random(n)
        words = {
            "interna" + "".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)
        }
        return generate_candidate_pairs(
            table(spark, ((word, 3) for word in words)), max_pairs=16
        ).count()

    assert (
        count_candidates(10_000) < 3 * 10_000 and count_candidates(40_000) < 3 * 40_000
    )


def test_counts_words_across_full_texts(spark):
    rows = (
        make_document_rows(["ÉCOLE École école, a×b÷c 1grand2 GRAND-Grand Āgrand"] * 3)
        + edge_case_documents()
    )
    counts = Counter(word for row in rows for word in latin_words(row["text"]))
    counts_df = count_words(
        explode_words(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    expected = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert dict(rows_of(counts_df)) == expected
    assert (expected["École"], expected["école"], expected["grand"]) == (6, 3, 12)


def test_empty_input_yields_no_variants(spark):
    assert (
        group_variants(count_words(explode_words(make_documents_df(spark, [])))).count()
        == 0
    )


def test_dominance_must_be_greater_than_one(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(table(spark, []), dominance=1)
