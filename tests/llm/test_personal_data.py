"""Tests for PII detection against reference regexes. All addresses and numbers are fictitious."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from skyripple.llm import validators
from skyripple.llm.personal_data import (
    RECOGNIZERS,
    Recognizer,
    find_personal_data,
    redact,
)
from skyripple.llm.queries import personal_data_report
from tests.builders import collect_column, collect_dicts
from tests.llm.builders import (
    make_documents_df,
    make_document_rows,
    edge_case_documents,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    doubled = (
        digit * (1 + pos % 2) for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 14 <= len(extract_digits(card)) <= 19 and is_luhn_valid(card),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 10 <= len(extract_digits(phone)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **kwargs):
    result_df = find_personal_data(
        make_documents_df(spark, make_document_rows(texts)), **kwargs
    )
    return collect_column(result_df, "spans", "doc_id")


def test_email_ip_card_and_phone_spans_match_reference_on_random_input(spark):
    fragments = [
        *"@@..--  ++()_%aZ01259é😀\n",
        "255",
        "256",
        "007",
        "4111 1111",
        "11111111",
        "a@b.c",
    ]
    fragments += ["1.2.3", "+49 30", "4111111111111111", "00000000000000", "x" * 300]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(3000)]
    expected = [reference_spans(text) for text in texts]
    actual = [
        [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_RULES
        ]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)


CASES = {
    "a@b.c_d@e.f": [("email", "a@b.c", 0.85), ("email", "_d@e.f", 0.85)],
    "😀 Mail: jo@example.org.": [("email", "jo@example.org", 1.0)],
    "10.0.0.1@example.org": [
        ("email", "10.0.0.1@example.org", 0.85),
        ("ip", "10.0.0.1", 0.6),
    ],
    "Server 192.0.2.7": [("ip", "192.0.2.7", 0.95)],
    "version 1.2.3.4": [("ip", "1.2.3.4", 0.25)],
    "999.1.2.3.4": [],
    "VISA 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
    "invoice 4111111111111111": [("card", "4111111111111111", 0.3)],
    "card 4111 1111 1111 1112": [],
    "card 4111 1111 1111 1111 12/29": [("embedded_card", "4111 1111 1111 1111", 0.65)],
    "4111 1111 1111 1111 12/29": [],
    "TÉLÉPHONE +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
    "call (202) 555-0143.": [("national_phone", "(202) 555-0143", 0.65)],
    "recall (202) 555-0143": [],
    "202-555-0143" + " " * 36 + "call": [("national_phone", "202-555-0143", 0.65)],
    "202-555-0143" + " " * 37 + "call": [],
    "GB82 WEST 1234 5698 7654 32 ASAP": [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
    "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
    "IBAN DE88370400440532013000": [],
    "SSN 078-05-1120, 666-05-1120": [("ssn", "078-05-1120", 0.65)],
    "078-05-1120": [],
    "routing 123456780 or 123456781": [("routing_number", "123456780", 0.55)],
    "[2001:db8::8a2e:370:7334]": [("ipv6", "2001:db8::8a2e:370:7334", 0.6)],
    "at 12:30:45 std::add a::b::c": [],
}


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    actual = {
        text: [(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in spans]
        for text, spans in zip(CASES, detect_spans(spark, CASES))
    }
    assert actual == CASES


def test_luhn_and_mod97_checksums_match_reference(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("0123456789" * 3 + "ABXZ", k=22)) for _ in range(2000)]
    checks = (
        check(col("text"))
        for check in (validators.passes_luhn, validators.passes_mod97)
    )
    result_df = make_documents_df(spark, make_document_rows(texts)).select(
        "doc_id", array(*checks).alias("passes")
    )
    numbers = (
        int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) for text in texts
    )
    expected = [
        [is_luhn_valid(text), number % 97 == 1] for text, number in zip(texts, numbers)
    ]
    assert collect_column(result_df, "passes", "doc_id") == expected
    assert all(map(any, zip(*expected)))


def test_supports_custom_recognizers_and_min_score(spark):
    staff_recognizer = Recognizer(
        "staff", "S-[0-9]{4}", 0.4, validators.passes_luhn, supporting="badge"
    )
    texts = ["S-1230 S-1231", "badge S-1230"]
    for min_score, expected_counts in ((0.5, [0, 1]), (0.4, [1, 1])):
        spans = detect_spans(
            spark,
            texts,
            recognizers=[*RECOGNIZERS, staff_recognizer],
            min_score=min_score,
        )
        assert list(map(len, spans)) == expected_counts


def test_redact_masks_all_spans_and_preserves_other_text(spark):
    filler = "é😀 " * 200
    expected_by_text = {
        f"{filler}jo@example.org{filler}192.0.2.7.": f"{filler}[EMAIL]{filler}[IP].",
        "10.0.0.1@example.org": "[EMAIL]",
        "+1 202 555 0143@example.org!": "[PHONE][EMAIL]!",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    redacted = redact(
        find_personal_data(
            make_documents_df(spark, make_document_rows(expected_by_text))
        )
    )
    assert collect_column(redacted, "text", "doc_id") == list(expected_by_text.values())


def test_very_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark):
    n = 1_000_000
    texts = ["a" * n + " @", "1" * n, "1 " * n, "+1" + "(" * n, "a@b" + ".c" * n]
    start_time = time.monotonic()
    *empty_spans, long_domain_spans, repeated_email_spans = detect_spans(
        spark, [*texts, "é a@b.c " * 50_000]
    )
    assert time.monotonic() - start_time < 120
    assert empty_spans == [[]] * 4 and [
        (s["start"], s["end"]) for s in long_domain_spans
    ] == [(0, 2 * n + 3)]
    assert [span["start"] for span in repeated_email_spans] == list(
        range(2, 400_000, 8)
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_rows_are_preserved_with_empty_spans(spark, rows):
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "spans", lit("replaced")
    )
    actual = collect_dicts(find_personal_data(docs))
    assert [(row["spans"], row["score"]) for row in actual] == [([], "extra")] * len(
        rows
    )


def test_report_matches_reference_without_python_udfs_or_shuffle(spark, data_dir):
    report = personal_data_report(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().toString()
    )
    expected = []
    for doc in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        spans = reference_spans(doc["text"])
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert [
        tuple(row.values()) for row in collect_dicts(report.drop("spans"), "doc_id")
    ] == expected
