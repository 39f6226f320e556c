"""Tests for the built-in corpus queries and the pipeline on sample, synthetic and empty tables."""

import base64
import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from skyripple.llm import queries, statements
from skyripple.llm.tables import SCHEMAS, read_table
from skyripple.session import checkpoint
from tests.builders import collect_column, collect_dicts, write_parquet
from tests.comparison import assert_same_rows, run_sql
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

SQL_BY_QUERY = {
    queries.boilerplate_free_texts: statements.BOILERPLATE_FREE_TEXTS,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS,
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
}
EMPTY_INPUT_QUERIES = [
    queries.boilerplate_free_texts,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.personal_data_report,
    queries.page_main_texts,
    queries.nearest_embeddings,
    queries.archived_pages,
    queries.predicted_languages,
    queries.text_probabilities,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(SQL_BY_QUERY[query], data_dir)
    )


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        write_parquet(tmp_path / f"{name}.parquet", schema, [])
    assert query(spark, str(tmp_path)).count() == 0


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = collect_dicts(
        queries.predicted_languages(spark, data_dir).join(labels, "doc_id")
    )
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    )
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows if r["held_out"]]) >= 0.98


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).where("held_out")
    rows = collect_dicts(scores.join(read_table(spark, data_dir, "labels"), "doc_id"))
    assert np.mean([row["predicted"] == row["toxic"] for row in rows]) >= 0.95


def test_archived_pages_report_full_payload_length_and_digest(spark, tmp_path):
    pages = [
        {"page_id": n, "html": html} for n, html in enumerate(["é", None, "é", ""])
    ]
    write_parquet(tmp_path / "pages.parquet", SCHEMAS["pages"], pages)
    html_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(p).digest()).decode() for p in ("é".encode(), b"")
    )
    rows = collect_dicts(queries.archived_pages(spark, str(tmp_path)), "page_id")
    assert [tuple(row.values()) for row in rows] == [
        (0, 2, html_digest, "response", None),
        (1, 0, empty_digest, "response", None),
        (2, 2, html_digest, "revisit", 0),
        (3, 0, empty_digest, "revisit", 1),
    ]


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    # Nonsense words stand in for toxic terms.
    texts = [
        random_text(n, 80) + " zorch quux zorch" * (n % 10 == 0) for n in range(300)
    ]
    texts[1:7] = [f"{text}\nAll rights reserved" for text in texts[1:6]] + [
        "All rights reserved"
    ]
    texts[12], texts[13] = texts[11].upper(), f"{texts[11]} more"
    texts[21] += f" {random_text('exam', 12)}"
    labels = [{"doc_id": n, "toxic": int(n % 10 == 0)} for n in range(250)]
    write_parquet(tmp_path / "labels.parquet", SCHEMAS["labels"], labels)
    items = [{"item_id": "q1", "text": random_text("exam", 30)}]
    write_parquet(tmp_path / "benchmark.parquet", SCHEMAS["benchmark"], items)
    rows = (
        make_document_rows(texts, source=lambda n: f"s{n % 6}") + edge_case_documents()
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))

    removed_ids_by_stage = [range(0, 300, 10), [6], [12, 13, 9100], [21]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_df, docs = docs, checkpoint(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        assert collect_column(removed_df, "doc_id", "doc_id") == list(expected_ids)
    docs_by_id = {row["doc_id"]: row for row in collect_dicts(docs)}
    assert (docs_by_id[1]["text"], docs_by_id[1]["n_chars"]) == (
        random_text(1, 80),
        len(random_text(1, 80)),
    )
    assert {
        row[name] for row in docs_by_id.values() for name in ("kept", "items", "rest")
    } == {"extra"}

    mix = collect_dicts(
        corpus_pipeline.mix_sources(spark, docs.where("doc_id < 300"), str(tmp_path))
    )
    shares = [np.mean([row["source"] == f"s{n}" for row in mix]) for n in range(6)]
    assert shares == pytest.approx([1 / 12, 2 / 12, 3 / 12] * 2, abs=0.01)
    assert len({(row["doc_id"], row["copy_no"]) for row in mix}) == len(mix)


@pytest.mark.parametrize("added", ["", "\nReposted by site {}"])
def test_deduplication_keeps_one_copy_of_widely_reprinted_article(
    spark, tmp_path, added
):
    article = "\n".join(random_text(f"paragraph {n}", 40) for n in range(3))
    rows = make_document_rows(
        [article, *(article + added.format(n) for n in range(7))], source=str
    )
    docs = make_documents_df(spark, rows).drop("n_chars")
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
    assert [(row["doc_id"], row["text"]) for row in collect_dicts(docs)] == [
        (0, article)
    ]


def test_mix_handles_edge_case_rows_and_overwrites_existing_copy_no(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_documents())
    ).selectExpr("*", "'extra' AS copy_no")
    mix = collect_dicts(corpus_pipeline.mix_sources(spark, docs, str(tmp_path)))
    assert sorted(row["copy_no"] for row in mix if row["source"] is None) == [1, 2, 3]
    assert all(row["text"].strip() and row["copies"] == "extra" for row in mix)
