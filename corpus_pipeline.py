"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from skyripple.llm.decontamination import drop_contaminated
from skyripple.llm.line_dedup import remove_boilerplate
from skyripple.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from skyripple.llm.near_dedup import drop_near_duplicates
from skyripple.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, in_fold
from skyripple.llm.tables import read_table
from skyripple.llm.toxicity import fit_toxicity
from skyripple.session import new_work_folder


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all non-text columns in a struct to avoid name clashes."""
    return docs.select(
        "doc_id", "text", "source", struct(docs.drop("text")["*"]).alias("rest")
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs` from a packed DataFrame."""
    rest = col("rest")
    return packed_df.select(
        *(c if c == "text" else rest[c].alias(c) for c in docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept.

    Training excludes the same 20% holdout as `queries.toxicity_scores`, so the accuracy of that
    query also applies to this stage.
    """
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~in_fold(0, 5))
    )
    return _unpack_columns(
        model.score(_pack_columns(docs)).where(col("toxicity") < TOXICITY_THRESHOLD),
        docs,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result.

    Articles reprinted by many sources are not treated as boilerplate; the next stage deduplicates
    them. `n_chars`, if present, is recomputed for modified texts. Texts that were already null or
    blank are kept.
    """
    is_modified = size("removed_lines") > 0
    rest = col("rest")
    stripped_df = remove_boilerplate(_pack_columns(docs), spare_reprints=True)
    cleaned_df = stripped_df.where(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(rest["n_chars"])
        cleaned_df = cleaned_df.withColumn("rest", rest.withField("n_chars", n_chars))
    return _unpack_columns(cleaned_df, docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the document with the smallest id in each near-duplicate group.

    Texts with no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight: one row per copy, numbered by `copy_no`. Drop texts with no words."""
    mixed_df = apply_mix(
        plan_mix(_pack_columns(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    numbered_df = mixed_df.withColumn(
        "rest", col("rest").withField("copy_no", col("copy_no"))
    )
    return _unpack_columns(numbered_df, docs.withColumn("copy_no", lit(0)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
