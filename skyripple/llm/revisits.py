"""WARC deduplication: store each payload once and write revisit records for its other captures.

Only headers are shuffled by payload digest. The original capture is selected with an aggregation,
so even a payload shared by a third of all captures is combined map-side before the shuffle. Its
revisits are salted when they are joined back to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    struct,
    unhex,
    when,
)

from skyripple.llm.rows import salted_join, deduplicate_by_key
from skyripple.llm.warc_files import write_warc
from skyripple.operators.skew import prepare_lookup, skew_aware_left_join
from skyripple.session import checkpoint

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_REPEATS_PER_ROW = 4096


def _record_id(capture_key: Column, repeat_index: Column) -> Column:
    """Build a name-based UUID, so that rewriting the same captures produces the same IDs."""
    digest = md5(concat_ws("/", F.hex(capture_key), repeat_index))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's headers and payload, with a `capture` key shared only by duplicates."""
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    return pages.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        unhex(sha1(payload)).alias("sha1"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    ).withColumn(
        "capture", expr("unhex(md5(concat_ws('/', hex(sha1), hex(url), page_id)))")
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the headers that become revisits, each with its `repeat` index and `original`."""
    header_counts = checkpoint(headers.groupBy(*headers.columns).count())
    sort_key = struct(
        isnull("page_id").alias("unnumbered"), "page_id", "url", "capture"
    )
    originals = (
        header_counts.groupBy("sha1")
        .agg(F.min(sort_key).alias("original"), F.sum("count").alias("captures"))
        .where("captures > 1")
    )
    # Explode duplicate rows in two steps to avoid building an array as long as the duplicate count.
    return (
        skew_aware_left_join(
            header_counts, checkpoint(originals), "sha1", col("captures")
        )
        .where("original IS NOT NULL")
        .withColumn(
            "from", expr(f"explode(sequence(0L, count - 1, {_REPEATS_PER_ROW}))")
        )
        .withColumn("to", least("count", col("from") + _REPEATS_PER_ROW) - 1)
        .withColumn("repeat", explode(sequence("from", "to")))
        .where("capture != original.capture OR repeat > 0")
        .select(*headers.columns, "repeat", "original")
    )


def deduplicate_payloads(
    pages: DataFrame, date: datetime, min_bytes: int = 0
) -> DataFrame:
    """Return one WARC record with new headers for each row of `page_id`, `url` and `payload`.

    Among rows with identical payloads of at least `min_bytes`, the one with the smallest ID becomes
    a response and the rest become revisits of it. Smaller payloads are always responses. Null IDs
    sort last, and a duplicate row is a revisit of its first copy. A null payload is treated as
    empty, a missing URL becomes `about:blank`, and other columns are ignored. Empty input produces
    no records.
    """
    captures = _build_captures(pages)
    is_large = col("payload_bytes") >= min_bytes
    revisits = checkpoint(_find_revisits(captures.drop("payload").where(is_large)))
    responses = captures.join(
        prepare_lookup(revisits.select("capture").distinct()), "capture", "anti"
    )
    duplicate_keys = revisits.where("capture = original.capture AND repeat = 1").select(
        "capture"
    )
    if not duplicate_keys.isEmpty():
        duplicates = captures.join(prepare_lookup(duplicate_keys), "capture", "semi")
        responses = responses.unionByName(deduplicate_by_key(duplicates, "capture"))

    timestamp = lit(f"{date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    # Rows with small payloads can be exact duplicates, but still need unique record IDs.
    repeat_index = when(is_large, 0).otherwise(monotonically_increasing_id())
    revisit_columns = {
        "record_type": lit("revisit"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to_id": _record_id(col("original.capture"), lit(0)),
        "refers_to_url": col("original.url"),
        "refers_to_date": timestamp,
    }
    return (
        responses.withColumns({"record_type": lit("response"), "repeat": repeat_index})
        .unionByName(revisits.withColumns(revisit_columns), allowMissingColumns=True)
        .withColumns(
            {"record_id": _record_id(col("capture"), col("repeat")), "date": timestamp}
        )
        .drop("capture", "repeat", "original")
    )


def write_deduplicated(
    pages: DataFrame, output_dir: str, min_bytes: int = 0, date: datetime | None = None
) -> DataFrame:
    """Write the output of `deduplicate_payloads` as WARC files and return the file listing.

    `date` defaults to the current time.
    """
    return write_warc(
        deduplicate_payloads(pages, date or datetime.now(timezone.utc), min_bytes),
        output_dir,
    )


def fill_revisit_digests(records: DataFrame) -> DataFrame:
    """Backfill each revisit's missing `payload_digest` from the response it references by ID.

    This lets `resolve_revisits` handle archives that use a hash other than SHA-1, and revisits
    that only record a server's "not modified" response. All other records pass through unchanged.
    """
    needs_digest = col("record_type").eqNullSafe("revisit") & isnull("payload_digest")
    revisits = checkpoint(records.where(needs_digest).drop("payload_digest"))
    digests = checkpoint(
        records.where("record_type = 'response'")
        .selectExpr("record_id AS refers_to_id", "payload_digest")
        .join(
            prepare_lookup(revisits.select("refers_to_id").distinct()),
            "refers_to_id",
            "semi",
        )
        .groupBy("refers_to_id")
        .agg(F.min("payload_digest").alias("payload_digest"))
    )
    backfilled = revisits.join(prepare_lookup(digests), "refers_to_id", "left")
    return records.where(~needs_digest).unionByName(backfilled)


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return the responses and revisits in `records`, filling in each revisit from its original.

    The original is the response with the same payload digest, with ties broken by the smallest
    `page_id`. A revisit gets the original's `inherited` columns, and its ID as `refers_to`. If the
    original is missing from the archives, `resolved` is false and those columns are null.
    """
    responses = records.where("record_type = 'response'")
    revisits = checkpoint(records.where("record_type = 'revisit'").drop(*inherited))
    revisit_digests = prepare_lookup(revisits.select("payload_digest").distinct())
    sort_key = struct(isnull("page_id").alias("unnumbered"), "page_id", *inherited)
    originals = checkpoint(
        responses.join(revisit_digests, "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"))
    )
    enriched_revisits = salted_join(
        revisits, {"payload_digest": originals}, "left"
    ).withColumns(
        {
            **{name: col("original")[name] for name in inherited},
            "refers_to": col("original.page_id"),
            "resolved": col("original").isNotNull(),
        }
    )
    response_columns = {"refers_to": lit(None).cast("long"), "resolved": lit(True)}
    return responses.withColumns(response_columns).unionByName(
        enriched_revisits.drop("original")
    )
