"""Tests for tokenization, ranking, sampling and salted joins."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from skyripple.llm.rows import salted_join, sample_per_label, with_rank
from skyripple.llm.texts import TokenizedTexts, slice_batches_by_bytes
from skyripple.session import MAX_GROUP_ROWS, checkpoint
from tests.builders import collect_column
from tests.llm.builders import split_on_whitespace, sorted_tuples


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00\x0b\x1c  ", max_size=40), min_size=1))
def test_token_hashes_match_iff_tokens_are_equal(texts):
    hashes = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    words = [split_on_whitespace(text) for text in texts]
    assert hashes.lengths().tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_batch_slices_are_bounded_and_keep_texts_intact():
    texts = ["x" * 30, None, "y" * 500, *["z" * 40] * 9]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches_by_bytes([batch], size=100)
    ]
    assert sum(slices, []) == texts
    assert all(
        len("".join(filter(None, slice_texts[1:]))) <= 100 for slice_texts in slices
    )


def test_ranks_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr(
        "id", "int(id % 10 = 0) AS kind", "-id AS value"
    )
    ranks = collect_column(with_rank(df, ["kind"], ["value"]), "rank", "kind", "value")
    assert ranks == [*range(900), *range(100)]


def test_sample_caps_rows_per_label_and_is_deterministic(spark):
    df = spark.range(1000).selectExpr("id", "int(id < 5) AS label")
    sample = sorted_tuples(sample_per_label(df, 50), "label", "id")
    assert [label for label, _ in sample] == [0] * 50 + [1] * 5
    assert (
        sorted_tuples(sample_per_label(df.repartition(3), 50), "label", "id") == sample
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys_without_losing_rows(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_GROUP_ROWS.setting, "500")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = checkpoint(session.range(3000).selectExpr(key_expr, "'extra' AS _salt"))
    lookup_df = session.range(2000).selectExpr("id AS key", "string(id) AS text")
    joined = salted_join(skewed_df, {"key": lookup_df}, how)
    columns = ["key", "_salt", "text"]
    assert joined.columns == columns
    assert sorted_tuples(joined, *columns) == sorted_tuples(
        skewed_df.join(lookup_df, "key", how), *columns
    )
    assert (
        max(collect_column(joined.groupBy(spark_partition_id()).count(), "count")) < 600
    )
