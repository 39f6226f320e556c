"""Queries on the archive file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyripple.operators import archive
from skyripple.session import new_work_folder
from skyripple.sources.tables import read_table


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's type, format version and expected processing outputs."""
    return archive.build_inventory(read_table(spark, data_dir, "archive_listing"))


def missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives with no level-0 output and save them in path order for the next run."""
    unprocessed = archive.missing_inputs(read_table(spark, data_dir, "archive_listing"))
    work_list_dir = new_work_folder(spark, "work-list")
    unprocessed.orderBy("path").write.parquet(work_list_dir)
    return spark.read.schema(unprocessed.schema).parquet(work_list_dir)


def archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recordings at each level, pending recordings and orphaned outputs per receiver."""
    return archive.summarize_backlog(read_table(spark, data_dir, "archive_listing"))
