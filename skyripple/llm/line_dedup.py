"""Remove boilerplate, defined as lines that appear on many distinct sites.

A line repeated within one site may be real content, whereas a line shared by many sites is usually
a notice, licence or menu. Distinct sites per line are estimated with a HyperLogLog sketch, so a
line on a million sites costs a few kilobytes per task. Exact counts are computed only when the
estimate is too close to the threshold.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    when,
    xxhash64,
)

from skyripple.llm.rows import join_results, row_key
from skyripple.operators.skew import prepare_lookup, skew_aware_left_join
from skyripple.session import checkpoint

# Skip the exact count when an estimate is at least this many standard errors from the threshold.
_MARGIN_STD_ERRORS = 6


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return `row_key`, `site`, `line_no`, `line_hash` and byte `share` for each non-blank line."""
    lines = docs.select(
        row_key(),
        when(col(site).isNotNull(), xxhash64(site)).alias("site"),
        octet_length("text").alias("n_bytes"),
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = btrim("line", lit(" \t\v\f\r"))
    share = expr("float(octet_length(line) / n_bytes)")
    hashed = lines.where(trimmed != "").withColumns(
        {"line_hash": xxhash64(trimmed), "share": share}
    )
    return hashed.drop("line", "n_bytes")


def build_site_sketches(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Build a HyperLogLog `sketch` of sites per `line_hash`, with 2 ** precision registers."""
    return lines.groupBy("line_hash").agg(
        hll_sketch_agg("site", precision).alias("sketch")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the site sketches of several crawls without rereading their texts."""
    merged = reduce(DataFrame.unionByName, sketches).groupBy("line_hash")
    return merged.agg(hll_union_agg("sketch").alias("sketch"))


def find_frequent_lines(
    lines: DataFrame, sketches: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return the `line_hash` of each line that appears on at least `min_sites` sites."""
    margin = 1 + _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("sites")
    )
    candidates = checkpoint(estimates.where(col("sites") >= min_sites - margin))
    is_certain = col("sites") >= min_sites + margin
    borderline = prepare_lookup(candidates.where(~is_certain).select("line_hash"))
    verified = (
        lines.join(borderline, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .where(col("sites") >= min_sites)
    )
    return candidates.where(is_certain).unionByName(verified).select("line_hash")


def _exclude_reprinted_articles(
    occurrences: DataFrame, spare_reprints: bool
) -> DataFrame:
    """Return the occurrences of frequent lines, excluding those that form a reprinted article.

    Each line is attributed to the smallest document id that contains it. A document is an original
    if over half of its bytes are frequent lines attributed to itself, and a reprint if over half
    are attributed to one other original. Reprints are exempt only if `spare_reprints` is set.
    """
    first_occurrences = occurrences.groupBy("line_hash").agg(
        expr("struct(min(row_key.id) AS id) AS first"), count("*").alias("uses")
    )
    lines_by_origin = checkpoint(
        skew_aware_left_join(
            occurrences, checkpoint(first_occurrences), "line_hash", col("uses")
        )
        .groupBy("row_key", "first")
        .agg(expr("collect_set(struct(line_no, share)) AS own"))
        .selectExpr(
            "row_key",
            "first",
            "own.line_no",
            "aggregate(own, 0D, (sum, line) -> sum + line.share) > 0.5 AS is_most",
            "row_key.id <=> first.id AS is_first",
        )
    )
    is_exempt = expr("is_most AND is_first")
    if spare_reprints:
        origins = lines_by_origin.groupBy("first").agg(
            bool_or(is_exempt).alias("is_original"), count("*").alias("uses")
        )
        originals = checkpoint(origins.where("is_original"))
        lines_by_origin = skew_aware_left_join(
            lines_by_origin, originals, "first", col("uses")
        )
        is_exempt = expr("is_most AND is_original IS NOT NULL")
    return lines_by_origin.where(~is_exempt).select(
        "row_key", explode("line_no").alias("line_no")
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 5,
    precision: int = 12,
    spare_originals: bool = False,
    spare_reprints: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites from every `text`.

    Lines are split on line feeds and trimmed before comparison. Adds `n_lines` and `removed_lines`
    (zero-based line numbers). Blank lines are preserved. Null and empty texts have no lines and
    are unchanged. Rows with a null site are cleaned but do not increase a line's site count, nor
    do duplicate rows. Empty input produces empty output.

    An article reprinted by many sites also meets the threshold and would be removed from the corpus
    entirely. With `spare_originals`, a document keeps the lines that occur under no smaller id,
    provided they make up over half of its bytes. Its other boilerplate is still removed, and a text
    assembled from lines of several earlier documents has no original. Rows with a null id are
    treated as a single document that sorts last. `spare_reprints` also preserves the article in
    documents where it makes up over half of the bytes, so that near-duplicate detection can still
    match them.
    """
    preserve_articles = spare_originals or spare_reprints
    lines = hash_lines(docs, site)
    lines = checkpoint(lines if preserve_articles else lines.drop("share"))
    boilerplate = find_frequent_lines(
        lines, build_site_sketches(lines, precision), min_sites, precision
    )
    removed = lines.join(prepare_lookup(boilerplate), "line_hash")
    if preserve_articles:
        removed = _exclude_reprinted_articles(removed, spare_reprints)
    line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n])"
    cleaned_text_sql = f"transform(array(split(text, '\n')), lines -> array_join({kept_lines_sql}, '\n'))[0]"
    return (
        join_results(docs, removed.groupBy("row_key").agg(line_numbers))
        .withColumn("removed_lines", expr("coalesce(removed_lines, array())"))
        .withColumns(
            {
                "text": expr(f"IF(size(removed_lines) = 0, text, {cleaned_text_sql})"),
                "n_lines": expr(
                    "IF(text != '', octet_length(text) - octet_length(replace(text, '\n')) + 1, 0)"
                ),
            }
        )
    )
