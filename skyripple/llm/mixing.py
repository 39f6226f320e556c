"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two full copies of every document, plus a
sample for the remaining 0.3. The sample is stratified by document length, so the mix preserves each
source's length distribution and a fixed number of documents yields a predictable word count. Within
a stratum, inclusion probabilities are proportional to size. Documents are ranked by their random
odds divided by their inclusion odds, and the first n are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from skyripple.llm.rows import join_results, row_key, uniform, with_rank
from skyripple.operators.skew import prepare_lookup
from skyripple.session import checkpoint

_STRATUM_COLUMNS = ["pool", "size_class"]


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("pool")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight`, cycling through `weights` in source order (nulls last)."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return with_rank(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def allocate_budget(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add a `target` per source by splitting `budget` times the total `source_size` by `weight`.

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed
    by weight. Redistribution can only increase the words per unit of weight, so the loop ends once
    no additional source reaches its cap.
    """
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sample_sizes(units: DataFrame) -> DataFrame:
    """Compute the word count `class_words` and the sample size `n` for each stratum.

    Sample sizes are rounded from the longest size class to the shortest, carrying the rounding
    error forward. A source has at most 126 size classes.
    """
    strata = units.groupBy(*_STRATUM_COLUMNS, "fraction").agg(
        count("*").alias("members"),
        F.sum("words").alias("class_words"),
        (F.sum(col("words").cast("double") ** 2) / F.sum("words")).alias("drawn_size"),
    )
    strata_by_source = strata.groupBy("pool", "fraction").agg(
        expr(
            """sort_array(collect_list(struct(size_class, members, class_words, drawn_size)), false)
            AS classes"""
        )
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + col("fraction") * stratum["class_words"]
        rounded = F.round(target_words / stratum["drawn_size"])
        n = greatest(lit(0), least(rounded, stratum["members"]))
        expected_words = least(n * stratum["drawn_size"], stratum["class_words"])
        return struct(
            (target_words - expected_words).alias("owed"),
            array_append(acc["n"], n).alias("n"),
        )

    initial = expr("named_struct('owed', 0D, 'n', CAST(array() AS array<double>))")
    allocated = strata_by_source.withColumn(
        "n", aggregate("classes", initial, allocate_stratum)["n"]
    )
    return allocated.select("pool", inline(arrays_zip("classes", "n"))).select(
        "pool", "classes.size_class", "classes.class_words", "n"
    )


def pareto_sample(
    units: DataFrame, stratum_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add a `drawn` flag to rows with a `row_key`, `inclusion` probability and sample size `n`.

    Exactly n rows are sampled per stratum, and a stratum does not need to fit in a single task.
    """
    rand = uniform("row_key", seed=seed)
    inclusion = least("inclusion", lit(1.0))
    odds_ratio = when(inclusion > 0, rand / (1 - rand) * (1 - inclusion) / inclusion)
    ranked = with_rank(
        units.withColumn("order", odds_ratio.otherwise(float("inf"))),
        stratum_cols,
        ["order", "row_key"],
    )
    return ranked.withColumn("drawn", col("rank") < col("n")).drop("order", "rank")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include, given a `weight` per `source`.

    The mix contains `budget` times the corpus word count, unless `max_repeats` limits it to less.
    Adds `size` (in words), the source's `source_size` and `target`, `copies`, and `taken` (size
    times copies). The result is deterministic for a given seed, regardless of partitioning.

    Null is treated as a separate source. Sources without a positive weight and texts without words
    are never selected. Duplicate rows all count towards the sizes and are sampled as one unit. Rank
    ties are broken by the smaller id. Empty input produces empty output.
    """
    key = row_key(content=["text", "source"])
    units = checkpoint(
        docs.select(key, _null_safe_source_key(), word_count().alias("size"))
        .groupBy("row_key", "pool", "size")
        .agg(F.sum("size").alias("words"))
    )
    sources = checkpoint(
        units.groupBy("pool")
        .agg(F.sum("words").alias("source_size"))
        .join(
            weights.groupBy(_null_safe_source_key()).agg(
                F.max("weight").alias("weight")
            ),
            "pool",
            "left",
        )
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets = allocate_budget(sources, budget, max_repeats).withColumns(
        {"whole": floor(rate), "fraction": rate % 1}
    )
    units = units.join(prepare_lookup(targets.drop("weight")), "pool").withColumn(
        "size_class", coalesce(floor(2 * log2("words")), lit(-1))
    )
    candidates = units.join(
        prepare_lookup(_compute_sample_sizes(units.where("words > 0"))),
        _STRATUM_COLUMNS,
        "left",
    )
    sampled = pareto_sample(
        candidates.withColumn("inclusion", expr("n * words / class_words")),
        _STRATUM_COLUMNS,
        seed,
    )
    with_copies = sampled.withColumn(
        "copies", expr("int(IF(size > 0, whole + int(drawn), 0))")
    )
    results = with_copies.selectExpr(
        "row_key", "size", "source_size", "target", "copies", "size * copies AS taken"
    )
    return join_results(docs, results, key)


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan `copies` times, adding a one-based `copy_no`."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return plan.withColumn("copy_no", explode(copy_numbers))
