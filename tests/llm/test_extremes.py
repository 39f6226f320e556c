"""Edge-case tests: empty tables, multi-megabyte texts that must not be truncated, and skewed keys."""

import base64
import hashlib
import math

import pytest
from pyspark.sql.functions import lit

from skyripple.llm.context_tree import score_code_length
from skyripple.llm.decontamination import find_contamination
from skyripple.llm.language_id import fit_language_model
from skyripple.llm.line_dedup import remove_boilerplate
from skyripple.llm.mixing import assign_cyclic_weights, plan_mix
from skyripple.llm.near_dedup import find_near_duplicates
from skyripple.llm.revisits import resolve_revisits, write_deduplicated
from skyripple.llm.shingles import ShingleSimilarity
from skyripple.llm.style_tree import extract_main_text
from skyripple.llm.tables import SCHEMAS
from skyripple.llm.warc_files import read_warc
from tests.builders import collect_dicts, make_df
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    random_text,
    sorted_tuples,
)

N_WORDS = 400_000
HUGE_TEXT = " ".join(f"w{n}" for n in range(N_WORDS))
ENDING_TEXT = random_text("ending", 12)


def benchmark(spark):
    return make_df(spark, SCHEMAS["benchmark"], [{"item_id": "q", "text": ENDING_TEXT}])


@pytest.mark.parametrize(
    ("result", "operator"),
    [
        ("removed_lines", remove_boilerplate),
        ("taken", lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [1, 2]))),
        ("component_id", find_near_duplicates),
        (
            "contaminated",
            lambda docs: find_contamination(docs, benchmark(docs.sparkSession)),
        ),
        ("lang_pred", lambda docs: fit_language_model(docs).predict(docs)),
        ("code_bits", lambda docs: score_code_length(docs, lit(True))),
    ],
)
def test_empty_input_returns_empty_output_with_result_columns(spark, result, operator):
    docs = make_documents_df(spark, [])
    output_df = operator(docs)
    assert {*docs.columns, result} <= {*output_df.columns} and collect_dicts(
        output_df
    ) == []


def test_removes_boilerplate_from_last_line_of_huge_text(spark):
    body = HUGE_TEXT.replace("0 ", "0\n")
    docs = make_documents_df(
        spark,
        make_document_rows([f"{body}\n{ENDING_TEXT}", *[ENDING_TEXT] * 4], source=str),
    )
    row = collect_dicts(remove_boilerplate(docs), "doc_id")[0]
    assert (row["removed_lines"], row["text"] == body) == ([body.count("\n") + 1], True)


def test_mix_plan_counts_all_words_of_huge_text(spark):
    docs = make_documents_df(
        spark, make_document_rows([HUGE_TEXT, ENDING_TEXT], source=str)
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert sorted_tuples(plan, "doc_id", "size", "copies") == [
        (0, N_WORDS, 1),
        (1, 12, 3),
    ]


def test_near_dedup_compares_huge_texts_without_truncation(spark):
    altered_text = HUGE_TEXT.replace("w3", "v3")
    result_df = find_near_duplicates(
        make_documents_df(
            spark,
            make_document_rows([HUGE_TEXT, f"{HUGE_TEXT} {ENDING_TEXT}", altered_text]),
        )
    )
    expected = [(0, N_WORDS - 4, 0), (1, N_WORDS + 8, 0), (2, N_WORDS - 4, 2)]
    assert sorted_tuples(result_df, "doc_id", "n_shingles", "component_id") == expected


def test_extracts_huge_article_without_truncation(spark):
    html = f"<nav>Home</nav><article><p>{HUGE_TEXT.replace('00 ', '00</p><p>')}</p></article>"
    page = {"page_id": 1, "url": "https://site.example/a", "html": html}
    (row,) = collect_dicts(extract_main_text(make_df(spark, SCHEMAS["pages"], [page])))
    assert row["text"].split("\n\n") == HUGE_TEXT.replace("00 ", "00\n").split("\n")


def test_detects_benchmark_item_at_end_of_huge_text(spark):
    result_df = find_contamination(
        make_documents_df(spark, make_document_rows([f"{HUGE_TEXT} {ENDING_TEXT}"])),
        benchmark(spark),
    )
    assert sorted_tuples(result_df, "n_words", "n_hit", "items") == [
        (N_WORDS + 12, 12, ["q"])
    ]


def test_code_length_covers_every_byte_of_huge_text(spark):
    scored_df = score_code_length(
        make_documents_df(spark, make_document_rows([HUGE_TEXT])), lit(False)
    )
    ((bits,),) = sorted_tuples(scored_df, "code_bits")
    assert math.isclose(bits, 8 * (len(HUGE_TEXT) + 1))


def test_huge_and_heavily_duplicated_payloads_round_trip_through_warc(
    spark, tmp_path, oversized
):
    oversized(100)
    payloads = [HUGE_TEXT, HUGE_TEXT, *["not found"] * 150, ENDING_TEXT]
    pages = [{"page_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    archive_dir = str(tmp_path / "archives")
    write_deduplicated(
        make_df(spark, "page_id long, url string, payload string", pages), archive_dir
    )
    records = collect_dicts(resolve_revisits(read_warc(spark, archive_dir)), "page_id")
    assert [row["refers_to"] for row in records] == [None, 0, None, *[2] * 149, None]
    for payload, row in zip(map(str.encode, payloads), records):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_digest"], row["payload"] == payload) == (digest, True)


def test_verifies_every_candidate_pair_with_skewed_document_ids(spark, oversized):
    oversized(100)
    texts = [f"{random_text(n % 2, 60)} {n}" for n in range(40)]
    pairs = [(0, n) for n in range(1, 39)] + [(n, 39) for n in range(39)]
    confirmed_df = ShingleSimilarity().confirm(
        spark.createDataFrame(pairs, "left long, right long"),
        make_documents_df(spark, make_document_rows(texts)),
    )
    assert sorted(sorted_tuples(confirmed_df, "left", "right")) == sorted(
        p for p in pairs if sum(p) % 2 == 0
    )
