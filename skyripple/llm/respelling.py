"""Normalize text by replacing spelling variants with their group's canonical (root) spelling."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from skyripple.llm.rows import join_results, evaluate_once, row_key
from skyripple.llm.spelling import LATIN_WORD_PATTERN
from skyripple.operators.skew import skew_aware_left_join
from skyripple.session import checkpoint


def _ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _match_case(original: Column, root: Column) -> Column:
    capitalized = concat(_ascii_upper(left(root, lit(1))), substr(root, lit(2)))
    is_all_caps = original.rlike("[A-Z]{2}") & ~original.rlike("[a-z]")
    return (
        when(is_all_caps, _ascii_upper(root))
        .when(original.rlike("^[A-Z]"), capitalized)
        .otherwise(root)
    )


def _apply_replacements(text: Column, replacements: Column, pattern: str) -> Column:
    """Replace the words at the positions given in `replacements`, in near-linear time."""

    def make_segment(order: Column, value: Column) -> Column:
        return struct(order.alias("order"), value.alias("value"))

    def rebuild_text(words: Column) -> Column:
        unchanged_positions = array_except(
            sequence(lit(0), size(words) - 1), replacements["place"]
        )
        segments = concat(
            transform(
                split(text, pattern), lambda gap, pos: make_segment(2 * pos, gap)
            ),
            transform(
                unchanged_positions, lambda pos: make_segment(2 * pos + 1, words[pos])
            ),
            transform(
                replacements, lambda r: make_segment(2 * r["place"] + 1, r["new"])
            ),
        )
        return array_join(sort_array(segments)["value"], "")

    return transform(array(regexp_extract_all(text, lit(pattern), 0)), rebuild_text)[0]


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Replace each `word` from `variants` with its `root` in the `text` column.

    `variants` is the output of `group_variants`. Many valid words are one edit away from a more
    common word, so group with a high `dominance` or filter the variants first. Words are
    ASCII-lowercased for matching. Initial capitals and all caps are preserved, and the rest of the
    text is unchanged. Adds a `respelled` column with each replacement's zero-based word position
    (`place`) and its `old` and `new` word.

    Null and empty texts are unchanged, duplicate rows get the same replacements, and empty input
    gives empty output. Very frequent variants are broadcast to avoid skew. Each task holds a few
    copies of one text in memory.
    """
    root_lookup = checkpoint(variants.where("word != root").select("word", "root", "n"))
    exploded_words = posexplode(regexp_extract_all("text", lit(pattern), 0)).alias(
        "place", "old"
    )
    lowercase_word = translate("old", string.ascii_uppercase, string.ascii_lowercase)
    keyed_docs = docs.select(evaluate_once(row_key()), "text")
    words = keyed_docs.select("row_key", exploded_words).withColumn(
        "word", lowercase_word
    )
    replacement = struct(
        "place", "old", _match_case(col("old"), col("root")).alias("new")
    )
    replacements = (
        skew_aware_left_join(words, root_lookup, "word", col("n"))
        .where("root IS NOT NULL")
        .groupBy("row_key")
        .agg(sort_array(collect_set(replacement)).alias("respelled"))
    )
    text = col("text")
    respelled = col("respelled")
    new_text = when(respelled.isNull(), text).otherwise(
        _apply_replacements(text, respelled, pattern)
    )
    return join_results(docs, replacements).withColumns(
        {"text": new_text, "respelled": coalesce(respelled, array())}
    )
