"""Connected regions of disturbed ionosphere in space and time.

Each node is a disturbed one-degree cell in one minute. Edges only link the same or consecutive
minutes, so connected components are found by divide and conquer over time: first within each hour,
then across hour boundaries in 60-hour buckets, and so on. The edges held by a task are bounded by
the grid size, and a region lasting a year is resolved in four passes.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, struct

from skyripple.functions.indices import DISTURBED_S4_THRESHOLD
from skyripple.functions.times import epoch_minute
from skyripple.operators.components import local_connected_components
from skyripple.operators.minutes import deduplicate_minutes
from skyripple.operators.sky import MAPPABLE_CONDITION, locate_pierce_points, with_cells
from skyripple.session import checkpoint

_SPAN_GROWTH = 60
# Half of the 26 neighbour offsets; edges are undirected, so the reverse offsets are redundant.
_FORWARD_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def _node_id_sql(d_minute: int = 0, d_lat: int = 0, d_lon: int = 0) -> str:
    """Build SQL for the node ID at an offset from the current row; only longitude wraps around."""
    row_index = f"(minute + {d_minute}) * 256 + lat_cell + {d_lat}"
    return f"({row_index}) * 360 + pmod(lon_cell + {d_lon}, 360)"


def _resolve_components(edges: pa.Table) -> pa.Table:
    """Map each node in `edges` to the smallest node ID in its connected component."""
    nodes, component_ids = local_connected_components(
        edges["a"].to_numpy(), edges["b"].to_numpy()
    )
    return pa.table({"old": nodes, "new": component_ids})


def _relabel(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    joined = df.join(id_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def with_regions(points: DataFrame) -> DataFrame:
    """Add a connected component ID, `region`, to rows with `minbin`, `lat_cell` and `lon_cell`."""
    points = checkpoint(
        points.withColumn("minute", epoch_minute("minbin")).withColumn(
            "region", expr(_node_id_sql())
        )
    )
    nodes = points.select("minute", "lat_cell", "lon_cell", "region").distinct()
    neighbour_ids = ", ".join(_node_id_sql(*offset) for offset in _FORWARD_OFFSETS)
    edges = nodes.selectExpr(
        "region AS a", "minute AS minute_a", f"explode(array({neighbour_ids})) AS b"
    ).join(nodes.selectExpr("region AS b", "minute AS minute_b"), "b")

    bucket_minutes = _SPAN_GROWTH
    while True:
        edges = checkpoint(edges)
        same_bucket = f"minute_a DIV {bucket_minutes} = minute_b DIV {bucket_minutes}"
        id_mapping = (
            edges.where(same_bucket)
            .selectExpr("a", "b", f"minute_a DIV {bucket_minutes} AS stretch")
            .groupBy("stretch")
            .applyInArrow(_resolve_components, "old bigint, new bigint")
        )
        boundary_edges = edges.where(f"NOT ({same_bucket})")
        if boundary_edges.isEmpty():
            return _relabel(points, "region", id_mapping).drop("minute")
        id_mapping = checkpoint(id_mapping)
        points = _relabel(points, "region", id_mapping)
        edges = _relabel(
            _relabel(boundary_edges, "a", id_mapping), "b", id_mapping
        ).distinct()
        bucket_minutes *= _SPAN_GROWTH


def find_disturbance_regions(minutes: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return one row per connected region of scintillating pierce points, keyed by its first node."""
    links = deduplicate_minutes(
        minutes,
        f"{MAPPABLE_CONDITION} AND s4 > {DISTURBED_S4_THRESHOLD}",
        "elev",
        "azim",
        "s4",
    )
    node_key = ["minbin", "lat_cell", "lon_cell"]
    points = with_cells(locate_pierce_points(links, recordings)).select(
        *node_key, "file_id", "s4"
    )
    return (
        with_regions(points)
        .groupBy("region")
        .agg(
            F.min(struct(*node_key)).alias("origin"),
            F.max("minbin").alias("last_minute"),
            count_distinct(*node_key).alias("n_nodes"),
            count("*").alias("n_points"),
            count_distinct("file_id").alias("n_files"),
            F.max("s4").alias("s4_max"),
        )
        .selectExpr(
            "origin.minbin AS first_minute",
            "origin.lat_cell AS first_lat_cell",
            "origin.lon_cell AS first_lon_cell",
            "last_minute",
            "n_nodes",
            "n_points",
            "n_files",
            "s4_max",
        )
    )
