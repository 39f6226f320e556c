"""Row key, join, ranking and sampling helpers that tolerate duplicate rows and hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from skyripple.operators.skew import prepare_lookup
from skyripple.session import MAX_GROUP_ROWS, checkpoint

# DDL field definition for the default `row_key`.
ROW_KEY_SCHEMA = "row_key struct<id: long, text_hash: long>"
# A wide row (one with a text or payload) costs a task as much as this many narrow rows.
_WIDE_ROW_THRESHOLD = 50


def row_key(id_col: str = "doc_id", content: Sequence[str] = ("text",)) -> Column:
    """Build a compact, non-null join key that is equal only for duplicate rows."""
    hashes = (xxhash64(name).alias(f"{name}_hash") for name in content)
    return F.struct(col(id_col).cast("long").alias("id"), *hashes).alias("row_key")


def evaluate_once(*columns: Column) -> Column:
    """Evaluate the named columns once per row, even if a later step explodes that row.

    Spark's code generation defers a plain projection until its value is used. After an explode, a
    text's hash would therefore be recomputed for each of its words or lines.
    """
    return inline(array(F.struct(*columns)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with `df`'s columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_results(
    df: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join `results` onto `df`. `results` must have at most one row per `row_key`."""
    key_col = unique_column_name(df, "_key")
    result_col = unique_column_name(df, "_found")
    packed = results.select(
        col("row_key").alias(key_col),
        F.struct(*results.drop("row_key").columns).alias(result_col),
    )
    joined = df.withColumn(key_col, row_key() if key is None else key).join(
        packed, key_col, "left"
    )
    return with_struct_fields(joined, col(result_col)).drop(key_col, result_col)


def salted_join(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a checkpointed `df` with tables too wide to broadcast, each on its key.

    Each hot key is split into as many salt buckets as its row count requires, and the matching
    table row is replicated once per bucket. Rows with a null key are salted too.
    """
    max_rows = max(1, MAX_GROUP_ROWS.get(df.sparkSession) // _WIDE_ROW_THRESHOLD)
    rand_col = unique_column_name(df, "_draw")
    salt_col = unique_column_name(df, "_salt")
    # A checkpoint is always read in the same order, so a retried task generates the same values.
    joined = df.withColumn(rand_col, xxhash64(monotonically_increasing_id()))
    for key, table in tables.items():
        hot_keys = (
            df.groupBy(key)
            .agg(ceil(count("*") / max_rows).alias(salt_col))
            .where(col(salt_col) > 1)
        )
        if hot_keys.isEmpty():
            joined = joined.join(table, key, how)
            continue
        hot_keys = prepare_lookup(hot_keys)
        n_salts = coalesce(salt_col, lit(1))
        row_salt = when(isnull(key), col(rand_col)).otherwise(pmod(rand_col, n_salts))
        all_salts = explode(sequence(lit(0), n_salts - 1))
        salted = joined.join(hot_keys, key, "left").withColumn(salt_col, row_salt)
        replicated = table.join(hot_keys, key, "left").withColumn(salt_col, all_salts)
        joined = salted.join(replicated, [key, salt_col], how).drop(salt_col)
    return joined.drop(rand_col)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_col = unique_column_name(df, "_key")
    lookup = prepare_lookup(keys_df.select(col("row_key").alias(key_col)))
    return df.withColumn(key_col, row_key()).join(lookup, key_col, how).drop(key_col)


def semi_join_by_row_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `row_key` is in `keys_df`. No text is shuffled if `keys_df` is small."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join_by_row_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `row_key` is not in `keys_df`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def top_n_per_key(
    df: DataFrame, key: Column | str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`. Each task limits rows before the shuffle."""
    row_number_col = unique_column_name(df, "_number")
    ranked = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(col(row_number_col) <= n).drop(row_number_col)


def deduplicate_by_key(
    df: DataFrame, key: Column | str, order_by: Column | None = None
) -> DataFrame:
    """Return one row per key, keeping the first by `order_by`."""
    return top_n_per_key(df, key, [key if order_by is None else order_by], 1)


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` within groups of any size. The `group_by` keys must be non-null.

    Rows are range-partitioned and sorted, so the running sum only covers each partition's row
    count per group.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_task": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*group_by, "_task").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(*group_by).orderBy("_task")
    ) - col("rows")
    offsets = partition_stats.select(
        *group_by, "_task", (preceding_rows - col("first")).alias("_shift")
    )
    return (
        sorted_df.join(prepare_lookup(offsets), [*group_by, "_task"])
        .withColumn("rank", col("_serial") + col("_shift"))
        .drop("_task", "_serial", "_shift")
    )


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash `columns` to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` narrow rows per non-null `label`."""
    label_counts = prepare_lookup(df.groupBy("label").count())
    randomized = df.withColumn("draw", uniform(*df.columns)).join(label_counts, "label")
    # Downsample first, so each label's sort stays close to `max_rows` even for common labels.
    downsampled = randomized.where(col("draw") * col("count") < 2 * max_rows).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        downsampled.withColumn("place", row_number)
        .where(col("place") <= max_rows)
        .select(df.columns)
    )
