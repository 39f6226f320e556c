"""Incremental ingestion of whole files: raw uploads into level 0, deliveries into level 3."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyripple.jobs.convert import convert_files
from skyripple.jobs.deliveries import Level0Source, get_deliveries, merge_deliveries
from skyripple.operators.phase import DEFAULT_PHASE_SETTINGS, PhaseSettings
from skyripple.session import checkpoint
from skyripple.sources.files import with_file_ids
from skyripple.sources.store import UnitTable
from skyripple.streaming.discovery import catalog_table, discover_files
from skyripple.streaming.feeds import (
    RUNS_PER_MERGE,
    AVAILABLE_NOW,
    Trigger,
    start_update_stream,
)


def watch_uploads(
    table: UnitTable,
    upload_root: str,
    catalog: DataFrame | None = None,
    pause_seconds: float | None = None,
) -> None:
    """Ingest each file moved into `upload_root` into a level-0 table, exactly once.

    Returns once caught up, unless `pause_seconds` sets a polling interval. Every discovered file,
    including empty and hidden ones, is recorded in a catalog stored alongside the table.
    """

    def convert_batch(new_files: DataFrame) -> None:
        files = new_files.selectExpr("location AS path", "size_bytes", "uri")
        convert_files(with_file_ids(files, catalog), table)
        table.merge_recent(RUNS_PER_MERGE)

    upload_catalog = catalog_table(table.spark, f"{table.root}/uploads")
    discover_files(
        upload_catalog, {"uploads": upload_root}, convert_batch, pause_seconds
    )


def start_level3(
    table: UnitTable,
    notifications: DataFrame,
    load_level0: Callable[[], Level0Source],
    settings: PhaseSettings = DEFAULT_PHASE_SETTINGS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that merges the level-3 products of new deliveries into a `delivery_table`.

    `notifications` is a stream of recordings rows, each sent after its level-0 records are stored,
    so a micro-batch never contains a partial recording. `load_level0` reloads the level-0 source
    for each micro-batch.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        level0 = load_level0()
        merge_deliveries(
            table, checkpoint(get_deliveries(level0, batch_df)), level0, settings
        )

    return start_update_stream(table, notifications, merge_batch, trigger)
