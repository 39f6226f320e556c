"""Streaming jobs over the minute feeds: reference receiver matching and station status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from skyripple.functions.indices import DISTURBED_S4_THRESHOLD
from skyripple.functions.times import utc_date
from skyripple.operators.compare import LINK_MINUTE_KEY, clean_exports
from skyripple.operators.minutes import (
    COMPARABLE_CONDITION,
    HIGH_ELEVATION_CONDITION,
    clean_minutes,
)
from skyripple.session import checkpoint
from skyripple.sources.store import (
    DAY,
    AppendOnlyTable,
    KeyedTable,
    partition_by_day,
    collect_days,
)
from skyripple.streaming.feeds import AVAILABLE_NOW, Trigger, start_update_stream

_LINK_SCHEMA = f"station_id bigint, minbin timestamp, prn string, {DAY} date"
_MATCH_PARTS = {
    "rows": f"""file_id bigint, minbin timestamp, prn string, ref_phi double, station_id bigint,
        sig_phi_l1 double, {DAY} date""",
    # Join state: distinct values seen on either side. Reference rows have a null `file_id`.
    "seen": f"{_LINK_SCHEMA}, file_id bigint, phi double",
}
_STATUS_SCHEMA = """
    station_id bigint, code string, last_minute timestamp, n_satellites bigint, s4_max double,
    worst_prn string, alert boolean"""


def match_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the table of minute records joined to the commercial reference receiver's values."""
    return AppendOnlyTable(spark, root, _MATCH_PARTS)


def _join_reference_minutes(
    measured_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    minutes = measured_df.where("file_id IS NOT NULL").withColumnRenamed(
        "phi", "sig_phi_l1"
    )
    exports = reference_df.where("file_id IS NULL").selectExpr(
        *LINK_MINUTE_KEY, "phi AS ref_phi"
    )
    return minutes.join(exports, LINK_MINUTE_KEY)


def start_matching(
    table: AppendOnlyTable,
    minutes: DataFrame,
    exports: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append one row per comparable minute record and distinct matching reference value.

    `minutes` must have a `station_id` (see `with_stations`). Either side may arrive arbitrarily
    late. All join state is stored in the table, and replaying a batch adds no rows.
    """
    measured_df = clean_minutes(minutes).where(COMPARABLE_CONDITION)
    measured_df = measured_df.selectExpr(
        *LINK_MINUTE_KEY, "file_id", "sig_phi_l1 AS phi"
    ).dropna()
    # Add zero to normalize -0.0 to 0.0.
    reference_df = (
        clean_exports(exports)
        .selectExpr(*LINK_MINUTE_KEY, "phi60_1 + 0D AS phi")
        .dropna()
    )
    dedup_key = struct(*LINK_MINUTE_KEY, "file_id", "phi")

    def match_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = checkpoint(
            batch_df.distinct().withColumn(DAY, utc_date("minbin"))
        )
        seen_df = table.part("seen", collect_days(incoming_df))
        new_df = checkpoint(
            incoming_df.withColumn("value", dedup_key)
            .join(seen_df.select(dedup_key.alias("value")), "value", "left_anti")
            .drop("value")
        )
        matches = _join_reference_minutes(
            new_df, seen_df.unionByName(new_df)
        ).unionByName(_join_reference_minutes(seen_df, new_df))
        table.append(
            rows=partition_by_day(matches, "minbin"),
            seen=partition_by_day(new_df, "minbin"),
        )

    return start_update_stream(
        table,
        measured_df.unionByName(reference_df, allowMissingColumns=True),
        match_batch,
        trigger,
    )


def status_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the status table, which summarizes each station's latest minute."""
    return KeyedTable(spark, root, _STATUS_SCHEMA, ["station_id"])


def _aggregate_station_status(latest_per_link: DataFrame) -> DataFrame:
    last_minute = F.max("latest.minbin").over(Window.partitionBy("station_id"))
    return (
        latest_per_link.withColumn("last_minute", last_minute)
        .where("latest.minbin = last_minute")
        .groupBy("station_id", "code", "last_minute")
        .agg(
            count("*").alias("n_satellites"),
            F.max("latest.s4").alias("s4_max"),
            expr("min_by(prn, struct(-latest.s4, prn)) AS worst_prn"),
            expr(f"max(latest.s4) > {DISTURBED_S4_THRESHOLD} AS alert"),
        )
    )


def start_status(
    table: KeyedTable, minutes: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert station status from a stream of minute records with `station_id` and `code`.

    State holds only the latest minute and its maximum S4 per station and satellite. It does not
    grow over time, and duplicate or late rows cannot revert it to an older value.
    """
    latest_per_link = (
        clean_minutes(minutes)
        .where(f"s4 IS NOT NULL AND {HIGH_ELEVATION_CONDITION}")
        .groupBy("station_id", "code", "prn")
        .agg(F.max(struct("minbin", "s4")).alias("latest"))
    )
    return start_update_stream(
        table,
        latest_per_link,
        lambda batch_df, _: table.upsert(_aggregate_station_status(batch_df)),
        trigger,
        mode="complete",
    )
