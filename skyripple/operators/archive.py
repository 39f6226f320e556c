"""Classify the files in an archive listing and report the processing backlog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, substring_index

from skyripple.functions import paths
from skyripple.sources.layouts import VERSIONS

_INPUT_STEM = rf"(?s)^raw/(.*){paths.RAW_SUFFIX_PATTERN}"
_OUTPUT_STEM = r"(?s)^out/(.*)_lvl([023])\.pq\z"
_LEVELS = (0, 2, 3)


def build_inventory(listing: DataFrame) -> DataFrame:
    """Return each distinct path's kind, version, output paths and whether it can be processed."""
    return (
        listing.select("path")
        .distinct()
        .withColumn("kind", paths.file_kind("path"))
        .withColumns(
            {
                "accepted": expr(f"(kind IN {paths.ACCEPTED_KINDS}) IS TRUE"),
                "version": paths.format_version("path"),
                "lvl0_path": paths.level0_path("path"),
            }
        )
        .withColumn(
            "lvl3_path", paths.product_path("IF(kind = 'lvl0', path, lvl0_path)", 3)
        )
    )


def missing_inputs(
    listing: DataFrame,
    pattern: str = "raw/*/*.bin.zip",
    versions: Collection[str] = VERSIONS,
) -> DataFrame:
    """Return inputs matching `pattern` and `versions` whose level-0 file is not in the listing."""
    outputs_df = listing.where("endswith(path, '_lvl0.pq')").selectExpr(
        "path AS output_path"
    )
    return (
        listing.where(paths.matches_glob("path", pattern))
        .select(
            "path",
            paths.format_version("path").alias("version"),
            paths.level0_path("path").alias("output_path"),
        )
        .where(col("version").isin(*versions))
        .distinct()
        .join(outputs_df.distinct(), "output_path", "left_anti")
        .select("path", "version", "output_path")
    )


def summarize_backlog(listing: DataFrame) -> DataFrame:
    """Count recordings at each level, pending inputs and orphaned outputs per receiver.

    Inputs and outputs are matched by grouping on their common path stem, which avoids a join.
    """
    is_input = f"path RLIKE r'{_INPUT_STEM}'"
    stems_df = (
        listing.where(f"{is_input} OR path RLIKE r'{_OUTPUT_STEM}'")
        .selectExpr(
            "startswith(path, 'raw/') AS is_input",
            f"""IF(is_input, regexp_extract(path, r'{_INPUT_STEM}'),
                regexp_extract(path, r'{_OUTPUT_STEM}')) AS stem""",
            f"regexp_extract(path, r'{_OUTPUT_STEM}', 2) AS level",
            "size_bytes",
        )
        .groupBy("stem")
        .agg(
            bool_or("is_input").alias("has_input"),
            expr("max(size_bytes) FILTER (WHERE is_input) AS input_bytes"),
            *(
                expr(f"bool_or(level = '{level}') AS has_lvl{level}")
                for level in _LEVELS
            ),
        )
    )
    is_pending = "has_input AND NOT has_lvl0"
    return stems_df.groupBy(substring_index("stem", "/", 1).alias("receiver")).agg(
        count_if("has_input").alias("n_inputs"),
        *(
            expr(f"count_if(has_input AND has_lvl{level}) AS n_lvl{level}")
            for level in _LEVELS
        ),
        expr(f"count_if({is_pending}) AS n_pending"),
        expr(
            f"coalesce(sum(input_bytes) FILTER (WHERE {is_pending}), 0) AS pending_bytes"
        ),
        expr("count_if(NOT has_input) AS n_orphans"),
    )
