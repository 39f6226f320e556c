"""Predefined queries that run each operator over a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from skyripple.llm.context_tree import compute_code_lengths
from skyripple.llm.decontamination import find_contamination
from skyripple.llm.language_id import fit_language_model
from skyripple.llm.line_dedup import remove_boilerplate
from skyripple.llm.mixing import assign_cyclic_weights, plan_mix
from skyripple.llm.near_dedup import find_near_duplicates
from skyripple.llm.personal_data import RECOGNIZERS, find_personal_data
from skyripple.llm.revisits import resolve_revisits, write_deduplicated
from skyripple.llm.rows import join_results
from skyripple.llm.style_tree import extract_main_text
from skyripple.llm.tables import read_table
from skyripple.llm.top_k import top_k
from skyripple.llm.toxicity import fit_toxicity
from skyripple.llm.unigram import compute_unigram_scores
from skyripple.llm.vectors import quantize
from skyripple.llm.warc_files import read_warc
from skyripple.session import checkpoint, new_work_folder

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
# Minimum probability at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.5


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from every document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "text", "n_lines", "size(removed_lines) AS n_removed"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized weighted mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), quantize("embedding").alias("vector")
    )
    return top_k(vectors.where("id % 50 = 0"), vectors, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and read back each page's metadata."""
    warc_dir = new_work_folder(spark, "warc")
    pages = read_table(spark, data_dir, "pages").withColumnRenamed("html", "payload")
    write_deduplicated(pages, warc_dir)
    headers = read_warc(spark, warc_dir).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
    )
    resolved = resolve_revisits(checkpoint(headers), inherited=["payload_bytes"])
    return resolved.select(*headers.columns, "refers_to")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = fit_language_model(docs.where(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with context tree and unigram models, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    scores = compute_unigram_scores(docs, ~held_out).join(
        compute_code_lengths(docs, ~held_out), "row_key"
    )
    return join_results(docs, scores).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    scored = fit_toxicity(docs, labels.where(~held_out)).score(
        docs.select("doc_id", "text")
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for context-independent types."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
