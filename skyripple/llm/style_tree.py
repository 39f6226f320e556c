"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree whose nodes are positions in the site layout. A node is
important if it varies across pages, either in presentation (the entropy of its child layouts) or
in content (how few pages share its text blocks). Each page is then pruned of branches that are
much less important than its highest-scoring one.

The tree is represented only as aggregated rows, so a host can have any number of pages. Entropy
cannot distinguish reader comments or rotating ads from an article, and gives no signal for a
single-page host, so importance also accounts for markup, link text and the article's boundaries.
Class names are only a prior: the tree overrides them when they would exclude the only part of a
site that varies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyripple.llm.page_pruning import (
    ScoredPage,
    compute_markup_weights,
    is_article_candidate,
)
from skyripple.llm.page_tree import PageTree
from skyripple.llm.rows import deduplicate_by_key
from skyripple.llm.texts import slice_batches_by_bytes
from skyripple.operators.skew import prepare_lookup, broadcast_if_small
from skyripple.session import checkpoint, new_work_folder

# Smoothing pseudo-count of entirely distinct pages, so two identical pages are only weak evidence.
_PRIOR_PAGES = 4
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"

_NODE_FIELDS = {
    "path": pa.int64(),
    "style": pa.int64(),
    "kind": pa.int64(),
    "parent": pa.int32(),
    "weight": pa.float32(),
    "in_article": pa.bool_(),
    "has_title": pa.bool_(),
}
_BLOCK_FIELDS = {
    "node": pa.int32(),
    "hash": pa.int64(),
    "size": pa.int32(),
    "plain": pa.int32(),
}
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
        # The text of each block, one per line.
        "lines": pa.string(),
        # Deduplication key: equal for a site's pages that differ only in marked-up boilerplate.
        "copy_key": pa.int64(),
    }
)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _extract_page_features(host: str, html: str) -> tuple[list, list, str, int]:
    """Return a page's nodes, blocks, lines and copy key. A page without a host is its own site."""
    page, nodes = PageTree(html), []
    weights = compute_markup_weights(page)
    site_hash = _hash(host or html)
    for element, weight in zip(page.elements, weights):
        parent_path = nodes[element.parent]["path"] if nodes else site_hash
        nodes.append(
            {
                "path": _hash(f"{element.label}:{element.ordinal}", parent_path),
                "style": _hash(" ".join(element.style)),
                "kind": _hash(element.label),
                "parent": element.parent,
                "weight": weight,
                "in_article": element.in_article,
                "has_title": element.has_title,
            }
        )
    blocks = [
        (element, _hash(text), len(text), plain) for element, text, plain in page.blocks
    ]
    content = str(
        [
            text_hash
            for node, text_hash, *_ in blocks
            if is_article_candidate(weights[node])
        ]
    )
    return (
        nodes,
        blocks,
        "\n".join(block.text for block in page.blocks),
        _hash(content, site_hash),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once and persist to Parquet, so structure can be read without the text."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "html"):
            features = map(
                _extract_page_features,
                batch["host"].to_pylist(),
                batch["html"].to_pylist(),
            )
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *zip(*features)], _PARSED_SCHEMA
            )

    spark = pages.sparkSession
    schema = from_arrow_schema(_PARSED_SCHEMA)
    work_dir = new_work_folder(spark, "parsed-pages")
    pages.select(
        col("page_id").cast("long"),
        "url",
        lower(regexp_extract("url", _HOST_PATTERN, 1)).alias("host"),
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
    ).mapInArrow(parse_batches, schema).write.parquet(work_dir, compression="zstd")
    return spark.read.schema(schema).parquet(work_dir)


def build_site_style_trees(parsed: DataFrame) -> DataFrame:
    """Compute the `pages` count and `presentation` and `content` importance per site node (`path`).

    Both scores are entropies normalized to [0, 1] by using the node's page count as the log base.
    A block that appears on c pages has entropy log c, and blocks are weighted by length. Pages are
    deduplicated first, so a frequently copied article is not mistaken for a template.
    """
    structure = parsed.select("copy_key", "nodes", "blocks")
    unique_pages = checkpoint(
        deduplicate_by_key(structure, "copy_key", xxhash64("nodes", "blocks"))
    )
    style_stats = (
        unique_pages.selectExpr("inline(nodes)")
        .groupBy("path", "style")
        .count()
        .groupBy("path")
        .agg(F.sum("count").alias("pages"), expr("sum(count * ln(count)) AS sameness"))
    )
    content_stats = (
        unique_pages.selectExpr(
            "inline(transform(blocks, b -> struct(nodes[b.node].path AS path, b)))"
        )
        .groupBy("path", "b.hash")
        .agg(count("*").alias("count"), F.sum("b.size").alias("size"))
        .groupBy("path")
        .agg(expr("sum(size * ln(count)) / sum(size) AS spread"))
    )
    return style_stats.join(content_stats, "path", "left").selectExpr(
        "path",
        "pages",
        "IF(pages > 1, greatest(1 - sameness / pages / ln(pages), 0), 1) AS presentation",
        f"1 - least(coalesce(spread, 0), ln(pages)) / ln(pages + {_PRIOR_PAGES}) AS content",
    )


def _with_importance(parsed: DataFrame, style_trees: DataFrame) -> DataFrame:
    """Add each node's `importance`. Nodes are looked up once per distinct page layout."""
    pages = parsed.withColumn("layout", xxhash64("nodes.path"))
    layout_nodes = pages.select(
        "layout", posexplode("nodes.path").alias("place", "path")
    ).distinct()
    layouts = checkpoint(
        checkpoint(layout_nodes)
        .join(prepare_lookup(style_trees), "path", "left")
        .fillna(1.0, ["presentation", "content"])
        .groupBy("layout")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, presentation, content))) AS importance"
            )
        )
    )
    n_nodes = layouts.agg(F.sum(size("importance"))).first()[0] or 0
    return pages.join(broadcast_if_small(layouts, n_nodes), "layout")


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `page_id`, `url` and `html`.

    A branch is pruned if its importance is below `threshold` times that of the page's best node.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Null and boilerplate-only pages produce an empty text.
    Duplicate rows get the same text. Other columns are dropped, and empty input produces empty
    output. A task needs tens of bytes of memory per byte of its longest page.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "lines"):
            features = batch.select(
                ["nodes", "blocks", "importance", "lines"]
            ).to_pylist()
            texts = [ScoredPage(**page).main_text(threshold) for page in features]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )

    parsed = parse_pages(pages)
    scored = _with_importance(parsed, build_site_style_trees(parsed))
    return scored.mapInArrow(prune_batches, "page_id long, url string, text string")
