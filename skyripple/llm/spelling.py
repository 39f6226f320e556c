"""Group spelling variants with an asymmetric q-chunk similarity join (Qin et al., 2011).

For each pair of words, the shorter is split into two disjoint chunks of half its length, and the
other contributes its positional q-grams of the same sizes. One edit affects only one chunk, so if
the words are one edit apart, the other chunk matches a q-gram: at the same position, or shifted by
one if the second word is longer. Q-grams at other positions cannot match and are never shuffled.
Candidate pairs are then verified by edit distance.

A common stem or suffix produces an oversized bucket, whose words are not paired directly. Because
they share that chunk, the remainders of two matching words are still one edit apart, so the join
is applied recursively to the remainders. This loses no matches and bounds the pairs per bucket.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from skyripple.operators.skew import skew_aware_left_join
from skyripple.session import checkpoint

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Spark's `levenshtein` takes quadratic time, so longer words are compared using binary search.
_LONG_WORD_LENGTH = 200


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern`, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate input rows produce duplicate words.
    """
    token = col("run")
    lowered = when(octet_length(token) == length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    return docs.select("doc_id", tokens).select("doc_id", lowered.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its row count `n`."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.where((length("word") >= min_length) & (col("n") >= min_count))


def _expand_signatures(entries: DataFrame) -> DataFrame:
    """Bucket each entry by each chunk or q-gram of its `rest`, removing that substring from `rest`.

    An entry's `rest` is `extra` (0 or 1) code points longer than the chunked entries it can match.
    When `extra` is 0, its q-grams equal its chunks, so the entry serves both sides of the join.
    """
    return (
        entries.withColumn("half", expr("int((length(rest) - extra) DIV 2)"))
        .selectExpr(
            "*", "stack(2, 0, half, half, length(rest) - extra - half) AS (place, q)"
        )
        .selectExpr("*", "explode(sequence(place, place + extra)) AS shifted")
        .selectExpr(
            "xxhash64(bucket, place, q, substring(rest, shifted + 1, q)) AS bucket",
            "word",
            "n",
            "extra",
            "left(rest, shifted) || substring(rest, shifted + q + 1) AS rest",
        )
    )


def _split_oversized_buckets(words: DataFrame, max_pairs: int) -> Iterator[DataFrame]:
    """Yield the signatures to join, level by level, halving `rest` in oversized buckets each time.

    Chunked words with one code point left cannot be split, but the alphabet size bounds their
    count.
    """
    entries = words.selectExpr("*", "word AS rest", "explode(array(0, 1)) AS extra")
    entries = entries.where("length(word) >= extra").withColumn(
        "bucket", expr("bigint(length(word) - extra)")
    )
    while True:
        signatures = _expand_signatures(entries)
        oversized = checkpoint(
            signatures.where("length(rest) - extra > 1")
            .groupBy("bucket")
            .agg(expr("count_if(extra = 0) AS n_chunks"), expr("count(*) AS n_grams"))
            .where(f"double(greatest(n_chunks, 1)) * n_grams > {max_pairs}")
        )
        if oversized.isEmpty():
            yield signatures
            return
        flagged = skew_aware_left_join(signatures, oversized, "bucket", col("n_grams"))
        yield flagged.where("n_chunks IS NULL").select(signatures.columns)
        entries = checkpoint(flagged.where("n_chunks > 0").select(signatures.columns))


def generate_candidate_pairs(words: DataFrame, max_pairs: int = 1024) -> DataFrame:
    """Return one row of `word`, `other` and their counts `n` and `other_n` per signature match.

    `words` must be unique on `word`. Buckets with more than `max_pairs` pairs are split further.
    """
    signatures = reduce(DataFrame.union, _split_oversized_buckets(words, max_pairs))
    chunks = signatures.where("extra = 0").select("bucket", "word", "n")
    qgrams = signatures.selectExpr("bucket", "extra", "word AS other", "n AS other_n")
    return (
        chunks.join(qgrams, "bucket")
        .where("extra = 1 OR word < other")
        .drop("bucket", "extra")
    )


def _is_one_edit_apart() -> Column:
    """Check whether `word` and `other` are one edit apart.

    Assumes that the two differ and that `other` is at least as long as `word`.
    """
    prefix_length = """aggregate(sequence(int(log2(length(word))), 0), 0, (known, bit) -> IF(
        left(word, known + shiftleft(1, bit)) = left(other, known + shiftleft(1, bit)),
        known + shiftleft(1, bit), known))"""
    suffix_matches = f"endswith(word, substring(other, {prefix_length} + 2))"
    return expr(
        f"IF(length(word) > {_LONG_WORD_LENGTH}, {suffix_matches}, levenshtein(word, other, 1) = 1)"
    )


def _resolve_roots(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield `word` and `root` for the words that have a `form`, breadth-first from the roots.

    A root can have any number of descendants, but a form's children are all one edit away, so
    joining on `form` has no hot keys. Counts grow geometrically along a chain, which keeps its
    depth logarithmic.
    """
    root_edges = edges.join(edges.selectExpr("word AS form"), "form", "left_anti")
    frontier = checkpoint(root_edges.selectExpr("word", "form AS root"))
    yield frontier
    while not frontier.isEmpty():
        children = edges.join(frontier.withColumnRenamed("word", "form"), "form")
        frontier = checkpoint(children.select("word", "root"))
        yield frontier


def group_variants(
    words: DataFrame, dominance: float = 2, max_pairs: int = 1024
) -> DataFrame:
    """Return each `word` and its count `n`, along with its `form`, `root`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's `form` is its most frequent neighbour, with ties broken by code-point order, provided
    that the neighbour's count `form_n` is at least `dominance` times its own; otherwise both are
    null. Following forms transitively gives the `root`, which is the word itself if it has no form.

    Counts of duplicate words are summed. Null words, words without a positive count and all other
    columns are dropped. Empty input produces empty output. `max_pairs` never changes the result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    totals = words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = checkpoint(totals.where("word IS NOT NULL AND n > 0"))
    pairs = (
        generate_candidate_pairs(words, max_pairs)
        .where(_is_one_edit_apart())
        .distinct()
    )
    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, near, m)"
    neighbours = checkpoint(
        pairs.selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr(
                f"min(struct(-m, near, m)) FILTER (WHERE m >= {dominance} * n) AS best"
            ),
        )
        .selectExpr("word", "n_near", "best.near AS form", "best.m AS form_n")
    )
    edges = neighbours.where("form IS NOT NULL").select("word", "form")
    return (
        words.join(neighbours, "word", "left")
        .join(reduce(DataFrame.union, _resolve_roots(edges)), "word", "left")
        .selectExpr(
            "word",
            "form",
            "nvl(root, word) root",
            "n",
            "nvl(n_near, 0) n_near",
            "form_n",
        )
    )
