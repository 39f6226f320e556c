"""Tests for removing boilerplate lines that appear on many sites."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from skyripple.llm import line_dedup
from tests.builders import collect_column
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "removed_lines")


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")] |= {row["source"]} - {None}
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    for row in rows:
        lines = row["text"].split("\n") if row["text"] else []
        removed = [
            n for n, line in enumerate(lines) if line.strip(" \t\v\f\r") in boilerplate
        ]
        text = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        yield row | {
            "text": row["text"] and text,
            "n_lines": len(lines),
            "removed_lines": removed,
        }


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    texts = [
        f"notice\n\nown {n}\n  notice \r\n" + "almost\n" * (n < 2) for n in range(3)
    ]
    rows = make_document_rows(texts, source=str) + make_document_rows(
        ["motto\nalmost"] * 50, 10, source="0"
    )
    rows += (
        make_document_rows(["notice", "almost"], 100, source=None)
        + edge_case_documents()
    )
    cleaned = line_dedup.remove_boilerplate(
        with_conflicting_columns(make_documents_df(spark, rows)), min_sites=3
    )
    actual = sorted_tuples(cleaned, *RESULT_COLUMNS)
    assert actual == sorted_tuples(list(reference_line_dedup(rows, 3)), *RESULT_COLUMNS)
    assert (0, "\nown 0\nalmost\n", 6, [0, 3]) in actual and (100, "", 1, [0]) in actual
    assert set(collect_column(cleaned, "row_key")) == {"extra"}


@pytest.mark.parametrize("precision", [6, 12])
def test_threshold_is_exact_despite_approximate_sketches(spark, oversized, precision):
    oversized(1000)
    site_counts = [5, *range(290, 311), 900]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(900)
    ]
    rows = make_document_rows(texts, source=str)
    cleaned = line_dedup.remove_boilerplate(
        make_documents_df(spark, rows), "source", 300, precision
    )
    assert sorted_tuples(cleaned, *RESULT_COLUMNS) == sorted_tuples(
        list(reference_line_dedup(rows, 300)), *RESULT_COLUMNS
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_spare_originals_keeps_article_in_first_copy_and_removes_notices(
    spark, oversized, shuffled
):
    if shuffled:
        oversized(1000)
    article = f"{random_text('lead', 40)}\n\n{random_text('body', 60)}"
    other = random_text("other", 30)
    rows = make_document_rows(
        [f"{other}\nnotice", *[f"{article}\nnotice"] * 4, "notice"], source=str
    )
    rows += [rows[1], rows[2] | {"doc_id": None}, *edge_case_documents()]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {"line": lit(0), "lines": lit(0)}
    )
    cleaned = line_dedup.remove_boilerplate(docs, min_sites=3, spare_originals=True)

    expected_original = {"text": article, "removed_lines": [3]}
    expected = [
        row | expected_original if row["doc_id"] == 1 else row
        for row in reference_line_dedup(rows, 3)
    ]
    actual = sorted_tuples(cleaned, *RESULT_COLUMNS)
    assert actual == sorted_tuples(expected, *RESULT_COLUMNS)
    assert (0, other, 2, [1]) in actual and (2, "", 4, [0, 2, 3]) in actual


def test_spare_originals_requires_more_than_half_of_text_to_be_shared(spark):
    texts = ["abcd\nxyz", "efgh\nuv", "abcd", "efgh"]
    docs = make_documents_df(spark, make_document_rows(texts, source=str))
    cleaned = line_dedup.remove_boilerplate(docs, min_sites=2, spare_originals=True)
    assert collect_column(cleaned, "text", "doc_id") == ["xyz", "efgh\nuv", "", ""]


def test_spare_reprints_keeps_article_and_removes_notices(spark):
    article = random_text("article", 40)
    texts = [
        f"{random_text(0, 30)}\nnotice",
        "notice",
        article,
        f"{article}\nnotice\nvia b",
    ]
    docs = make_documents_df(
        spark,
        make_document_rows([*texts, f"{article}\n{random_text(1, 90)}"], source=str),
    )
    cleaned = line_dedup.remove_boilerplate(docs, min_sites=3, spare_reprints=True)
    expected = [
        random_text(0, 30),
        "",
        article,
        f"{article}\nvia b",
        random_text(1, 90),
    ]
    assert collect_column(cleaned, "text", "doc_id") == expected


def test_merges_sketches_from_two_crawls(spark):
    crawls = [
        make_documents_df(
            spark, make_document_rows(["shared"] * 3, first_id, source=str)
        )
        for first_id in (0, 2)
    ]
    sketches = (
        line_dedup.build_site_sketches(line_dedup.hash_lines(crawl)) for crawl in crawls
    )
    merged = line_dedup.merge_sketches(*sketches).selectExpr(
        "hll_sketch_estimate(sketch) AS sites"
    )
    assert collect_column(merged, "sites") == [5]
