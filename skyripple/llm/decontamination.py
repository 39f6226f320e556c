"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson, Aiken, 2003).

The minimum of every `w` consecutive k-gram hashes is selected as a fingerprint. Two texts that
share `w + k - 1` consecutive words therefore share a fingerprint at the same offset in that span,
while only about 2 / (w + 1) of the k-grams enter the join. Each match is then extended to the full
benchmark window and verified word by word, so the result is exact. Uses only built-in Spark SQL.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from skyripple.llm.rows import (
    join_results,
    anti_join_by_row_key,
    row_key,
    deduplicate_by_key,
)
from skyripple.operators.skew import prepare_lookup, broadcast_if_small
from skyripple.session import checkpoint

# A word is a sequence of ASCII letters, ASCII digits or non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"
# A packed fingerprint (the `mark` column) is a k-gram hash with its position in the low bits.
# These bits are enough to index any Spark array of words.
_POSITION_BITS = 27
_POSITION_MASK = 2**_POSITION_BITS - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding recomputation inside array lambdas."""
    return transform(F.array(value), body)[0]


def _tokenize() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _window_starts(values: Column, width: int) -> Column:
    """Return the start index of every sliding window of `width` values."""
    last_start = size(values) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(F.array())


def _map_sliding_windows(
    values: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply `func(elements, start)` to each sliding window without building an array per window."""

    def map_windows(array: Column) -> Column:
        def apply_at(start: Column) -> Column:
            return func(
                [get(array, start + i if i else start) for i in range(width)], start
            )

        return transform(_window_starts(array, width), apply_at)

    return _let(values, map_windows)


def _pack_fingerprint(kgram: list[Column], start: Column) -> Column:
    return shiftleft(xxhash64(*kgram), _POSITION_BITS).bitwiseOR(start)


def winnow(words: Column, k: int, w: int) -> Column:
    """Return the packed minimum hash of every `w` consecutive k-grams, taking the leftmost on ties."""
    packed = _map_sliding_windows(
        transform(words, lambda word: xxhash64(word)), k, _pack_fingerprint
    )
    return (
        array_distinct(
            _map_sliding_windows(packed, w, lambda hashes, _: least(*hashes))
        )
        if w > 1
        else packed
    )


def _unpack_fingerprint(packed: Column) -> Column:
    return shiftright(packed, _POSITION_BITS).alias("fingerprint")


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK).cast("int")


def _choose_winnowing_params(lengths: list[int], k: int) -> list[tuple[int, int]]:
    """Return the (k, w) pairs needed to detect benchmark windows of the given lengths.

    A smaller `w` selects a superset of the fingerprints of a larger one, so a single pair covers
    all windows of at least k words.
    """
    params = [(length, 1) for length in lengths if length < k]
    long_lengths = [length for length in lengths if length >= k]
    return params + [(k, min(long_lengths) - k + 1)] if long_lengths else params


def _extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, where `window` is an array of words."""

    def build_windows(words: Column) -> Column:
        slices = transform(
            _window_starts(words, window),
            lambda start: F.slice(words, start + 1, window),
        )
        return when(size(words).between(1, window), F.array(words)).otherwise(slices)

    item_id = col("item_id").cast("string")
    return benchmark.select(
        item_id, explode(_let(_tokenize(), build_windows)).alias("window")
    ).distinct()


def _fingerprint_windows(
    item_windows: DataFrame, lengths: list[int], k: int
) -> DataFrame:
    """Return each distinct `window` with its single `fingerprint` and that k-gram's `offset`."""
    packed = lit(None).cast("long")
    for length in lengths:
        packed_for_length = winnow(
            col("window"), *_choose_winnowing_params([length], k)[0]
        )[0]
        packed = when(size("window") == length, packed_for_length).otherwise(packed)
    fingerprinted = item_windows.select("window").distinct().withColumn("mark", packed)
    offset = _unpack_position(fingerprinted.mark).alias("offset")
    return fingerprinted.select(
        "window", _unpack_fingerprint(fingerprinted.mark), offset
    )


def _find_seeds(
    docs: DataFrame, fingerprints: DataFrame, winnowing_params: list[tuple[int, int]]
) -> DataFrame:
    """Return `n_words` and `seeds` (packed fingerprints matching the benchmark) per `row_key`."""

    def fingerprint_document(words: Column) -> Column:
        # The leading null is a sentinel that preserves the word count of documents with no match.
        packed = concat(
            F.array(lit(None).cast("long")),
            *(winnow(words, *p) for p in winnowing_params),
        )
        return F.array(struct(size(words).alias("n_words"), packed.alias("marks")))

    return (
        docs.select(row_key(), "text")
        .select("row_key", inline(_let(_tokenize(), fingerprint_document)))
        .select("row_key", "n_words", explode("marks").alias("mark"))
        .select("*", _unpack_fingerprint(col("mark")))
        .join(fingerprints.withColumn("shared", lit(True)), "fingerprint", "left")
        .where("shared OR mark IS NULL")
        .groupBy("row_key", "n_words")
        .agg(collect_set("mark").alias("seeds"))
    )


def _extend_seeds(
    docs: DataFrame, seeds: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Extend seeds to exact benchmark matches, returning `row_key`, `window`, `start` and `end`."""

    def extract_context(words: Column, seed: Column) -> Column:
        context_start = greatest(_unpack_position(seed) - window + 1, lit(0))
        return struct(
            _unpack_fingerprint(seed),
            _unpack_position(seed).alias("position"),
            context_start.alias("first"),
            F.slice(words, context_start + 1, 2 * window - 1).alias("around"),
        )

    def extract_seed_contexts(words: Column) -> Column:
        return transform("seeds", lambda seed: extract_context(words, seed))

    nonempty_seeds = seeds.where(size("seeds") > 0)
    candidate_docs = docs.select(row_key(), "text").join(
        prepare_lookup(nonempty_seeds.select("row_key")), "row_key", "left_semi"
    )
    return (
        deduplicate_by_key(candidate_docs, "row_key")
        .join(nonempty_seeds, "row_key")
        .select("row_key", inline(_let(_tokenize(), extract_seed_contexts)))
        .join(windows, "fingerprint")
        .withColumn("start", col("position") - col("offset"))
        .where(
            "IF(start >= first, slice(around, start - first + 1, size(window)) = window, false)"
        )
        .selectExpr("row_key", "window", "start", "start + size(window) AS end")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    covered_positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )

    def to_spans(positions: Column) -> Column:
        next_positions = transform(positions, lambda position: position + 1)
        starts = array_except(positions, next_positions)
        ends = array_except(next_positions, positions)
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return _let(sort_array(array_distinct(covered_positions)), to_spans)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, k: int
) -> DataFrame:
    """Compute the contamination columns for each `row_key`."""
    if window < 1 or k < 1:
        raise ValueError("window and k must be positive")
    item_windows = checkpoint(_extract_benchmark_windows(benchmark, window))
    # The broadcast limit assumes narrow rows, so weight each window by word count and byte length.
    weighted_row_count, lengths = item_windows.selectExpr(
        "coalesce(sum(size(window) / 2 + octet_length(array_join(window, '')) / 32), 0)",
        "collect_set(size(window))",
    ).first()
    windows = broadcast_if_small(
        checkpoint(_fingerprint_windows(item_windows, lengths, k)), weighted_row_count
    )
    fingerprints = prepare_lookup(windows.select("fingerprint").distinct())
    seeds = checkpoint(
        _find_seeds(docs, fingerprints, _choose_winnowing_params(lengths, k))
    )
    hits = checkpoint(_extend_seeds(docs, seeds, windows, window))
    spans = hits.groupBy("row_key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    matched_items = (
        hits.select("row_key", "window")
        .distinct()
        .join(broadcast_if_small(item_windows, weighted_row_count), "window")
        .groupBy("row_key")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )
    return (
        seeds.join(spans, "row_key", "left")
        .join(matched_items, "row_key", "left")
        .withColumn("hit_spans", _merge_spans(coalesce("spans", F.array())))
        .selectExpr(
            "row_key",
            "bigint(n_words) AS n_words",
            "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
            "hit_spans",
            "coalesce(items, array()) AS items",
            "spans IS NOT NULL AS contaminated",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    `benchmark` has `item_id` and `text` columns. A window is any `window` consecutive words of an
    item, or the whole item if it is shorter. Matching is case-insensitive for A-Z and ignores ASCII
    punctuation. `k` does not affect the result; it only trades off the number of fingerprints
    against false-positive candidates.

    Adds `n_words`, `n_hit`, `hit_spans` (zero-based word positions, end exclusive), `items` (the
    matched item ids, as sorted strings) and `contaminated`. Null text has no words. An item with a
    null id still matches but is omitted from `items`, and duplicate items count once. Empty input
    produces empty output, and an empty benchmark matches nothing.
    """
    return join_results(docs, _compute_overlaps(docs, benchmark, window, k))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 6
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return anti_join_by_row_key(
        docs, _compute_overlaps(docs, benchmark, window, k).where("contaminated")
    )
