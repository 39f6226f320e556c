"""Maintain a product table that holds the latest delivery of each recording."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from skyripple.jobs.convert import read_level0_records
from skyripple.jobs.levels import PRODUCT_ORDER, level_named, level_of
from skyripple.operators.phase import DEFAULT_PHASE_SETTINGS, PhaseSettings
from skyripple.operators.products import materialize_second_bins
from skyripple.operators.skew import prepare_lookup, broadcast_if_small
from skyripple.session import checkpoint
from skyripple.sources.store import UnitTable, partition_by_day, deduplicate_by_key
from skyripple.sources.tables import SCHEMAS

# Source of level-0 records: the library's level-0 table, or any DataFrame of observations.
Level0Source = UnitTable | DataFrame
# Deliveries with the same path are versions of one recording, ordered by these columns.
DELIVERY_ORDER = ["arrived_at", "file_id"]
# Maximum number of ids to inline in an IN filter.
_MAX_FILTER_IDS = 20_000


def delivery_table(spark: SparkSession, root: str, level: str = "lvl3") -> UnitTable:
    """Return the table of a level's rows, with the `path` and `arrived_at` of their delivery."""
    schema = f"path string, arrived_at timestamp, {level_named(level).schema}"
    return UnitTable(
        spark, root, schema, SCHEMAS["recordings"], unit_id=["file_id"], key=["path"]
    )


def read_records_for_files(level0: Level0Source, files: DataFrame) -> DataFrame:
    """Read the level-0 records of the given files, avoiding a full scan.

    The level-0 table tracks each file's directories. For any other source, the ids are pushed down
    as a filter to prune partitions and row groups; only bulk loads fall back to a semi join.
    """
    file_ids = files.select("file_id")
    if isinstance(level0, UnitTable):
        return read_level0_records(level0, file_ids)
    id_literals = [str(file_id) for (file_id,) in file_ids.take(_MAX_FILTER_IDS + 1)]
    if len(id_literals) > _MAX_FILTER_IDS:
        return level0.join(prepare_lookup(file_ids), "file_id", "left_semi")
    return level0.where(
        f"file_id IN ({', '.join(id_literals)})" if id_literals else "false"
    )


def get_deliveries(level0: Level0Source, recordings: DataFrame) -> DataFrame:
    """Return the recordings that have level-0 records."""
    stored_ids = read_records_for_files(level0, recordings).select("file_id").distinct()
    return recordings.join(stored_ids, "file_id", "left_semi")


def get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery for each path."""
    earliest = deliveries.groupBy("path").agg(
        F.min(struct(*DELIVERY_ORDER)).alias("earliest")
    )
    return earliest.select("path", "earliest.*")


def get_newer_deliveries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest incoming delivery per path, if it is new or newer than the stored one."""
    existing = stored.join(incoming, "path", "left_semi")
    return checkpoint(
        deduplicate_by_key(incoming, ["path"], DELIVERY_ORDER)
        .join(
            existing.select("path", struct(*DELIVERY_ORDER).alias("stored")),
            "path",
            "left",
        )
        .where(f"stored IS NULL OR struct({', '.join(DELIVERY_ORDER)}) > stored")
        .select("file_id", "path", "arrived_at")
    )


def merge_deliveries(
    table: UnitTable | Sequence[UnitTable],
    deliveries: DataFrame,
    level0: Level0Source,
    settings: PhaseSettings = DEFAULT_PHASE_SETTINGS,
) -> int:
    """Process and upsert the deliveries that are newer than the stored version of their path.

    Each delivery replaces its entire recording. Merging the same or an older delivery is a no-op.
    Multiple tables, such as one per level, share the full-rate computation and are then written
    sequentially. Returns the number of recordings added or replaced in any of the tables.
    """
    pending = []
    for target in [table] if isinstance(table, UnitTable) else table:
        updates = get_newer_deliveries(deliveries, target.units())
        if n_updates := updates.count():
            pending.append((target, updates, n_updates))
    if not pending:
        return 0
    all_updates = reduce(
        lambda acc, df: acc.union(df).distinct(), (df for _, df, _ in pending)
    )
    records = read_records_for_files(level0, all_updates)
    second_bins = (
        materialize_second_bins(records, settings) if len(pending) > 1 else None
    )
    for target, updates, n_updates in pending:
        products = level_of(target).derive(records, settings, second_bins).rows
        products = products.join(broadcast_if_small(updates, n_updates), "file_id")
        target.replace(updates, partition_by_day(products, "minbin", *PRODUCT_ORDER))
    return all_updates.count()
