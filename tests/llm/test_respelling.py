"""Tests for spelling normalization against a reference regex substitution. The typos are synthetic."""

import random
import re

import pytest

from skyripple.llm.respelling import normalize_spelling
from skyripple.llm.spelling import count_words, group_variants, explode_words
from tests.builders import collect_dicts, make_df
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    sorted_tuples,
    with_conflicting_columns,
)


def make_variants_df(spark, roots):
    rows = (
        {"word": word, "root": root, "n": len(word) ** 4}
        for word, root in roots.items()
    )
    return make_df(spark, "word string, root string, n long", rows)


def test_replaces_typos_with_common_spelling_and_preserves_case(spark):
    texts = [
        "The house, the garden. " * 20,
        "Housse 😀 HOUSSE\ngardn-gardn 2gardn housse",
        "École",
    ]
    docs = make_documents_df(spark, make_document_rows(texts))
    variants = group_variants(count_words(explode_words(docs)))
    clean, corrected, other = collect_dicts(
        normalize_spelling(docs, variants), "doc_id"
    )
    assert (clean["text"], clean["respelled"], other["text"]) == (texts[0], [], "École")
    assert corrected["text"] == "House 😀 HOUSE\ngarden-garden 2garden house"
    assert [change["place"] for change in corrected["respelled"]] == [*range(6)]
    assert corrected["respelled"][1] == {"place": 1, "old": "HOUSSE", "new": "HOUSE"}


@pytest.mark.parametrize("group_rows", [None, 20])
def test_edge_case_and_very_long_texts_match_reference(spark, oversized, group_rows):
    if group_rows:
        oversized(group_rows)
    rng = random.Random(0)
    roots = {"a": "ab", "ab": "b", "éab": "éa", "bb": "bb", "x": "xy"}
    texts = ["".join(rng.choices("abé ,\n😀", k=n)) for n in (*range(60), 1_000_000)]
    rows = make_document_rows(texts) + edge_case_documents()

    def reference_normalize(text):
        return text and re.sub(
            "[A-Za-zÀ-ÿ]+", lambda match: roots.get(match[0], match[0]), text
        )

    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS root", "2 AS respelled"
    )
    expected = [
        row | {"text": reference_normalize(row["text"]), "root": 1} for row in rows
    ]
    columns = "doc_id", "text", "root"
    assert sorted_tuples(
        normalize_spelling(docs, make_variants_df(spark, roots)), *columns
    ) == sorted_tuples(expected, *columns)


def test_empty_documents_or_variants_are_a_noop(spark):
    assert normalize_spelling(
        make_documents_df(spark, []), make_variants_df(spark, {"a": "b"})
    ).isEmpty()
    unchanged = normalize_spelling(
        make_documents_df(spark, make_document_rows(["a b"])),
        make_variants_df(spark, {}),
    )
    assert sorted_tuples(unchanged, "text", "respelled") == [("a b", [])]
