"""Prune a page to its main content, using node importance scores from the site's tree."""

from __future__ import annotations

from collections.abc import Iterator

from skyripple.llm.page_tree import CONTENT, FURNITURE, SUSPECT, UNMARKED, PageTree

# Fraction of a node's importance that comes from its subtree; the rest is its presentation score.
_ATTENUATION = 0.9
# Importance multiplier for text outside the page's article.
_OUTSIDE_ARTICLE_WEIGHT = 0.25
# Multiplier for elements whose name suggests boilerplate, unless other text is marked as content.
_SUSPECTED_BOILERPLATE_WEIGHT = 0.15


def compute_markup_weights(page: PageTree) -> list[float]:
    """Return a weight for each element's text based on the page's markup."""
    markings = page.inherited_markings()
    weights = {
        UNMARKED: 1.0,
        CONTENT: 1.0,
        SUSPECT: _SUSPECTED_BOILERPLATE_WEIGHT,
        FURNITURE: 0.0,
    }
    if any(markings[block.element] == CONTENT for block in page.blocks):
        weights |= {UNMARKED: _OUTSIDE_ARTICLE_WEIGHT, SUSPECT: 0.0}
    return [weights[marking] for marking in markings]


def is_article_candidate(weight: float) -> bool:
    """Return whether a node with this markup weight is eligible to be the page's best node."""
    return weight not in (0, _OUTSIDE_ARTICLE_WEIGHT)


class ScoredPage:
    """A parsed page with `nodes` ordered parents first and one `importance` entry per node."""

    def __init__(
        self, nodes: list[dict], blocks: list[dict], importance: list[dict], lines: str
    ):
        self._nodes, self._importance = nodes, importance
        self._texts = [
            (block["node"], line) for block, line in zip(blocks, lines.split("\n"))
        ]
        self._sizes = [0] * len(nodes)
        plain_sizes = [0] * len(nodes)
        for block in blocks:
            if nodes[block["node"]]["weight"]:
                self._sizes[block["node"]] += block["size"]
                plain_sizes[block["node"]] += block["plain"]
        blended_scores = (
            self._blend(idx, entry["content"]) for idx, entry in enumerate(importance)
        )
        scores = [
            node["weight"] * blended for node, blended in zip(nodes, blended_scores)
        ]
        # A node's mass is the size of its direct text, weighted by its importance.
        self._masses = [score * size for score, size in zip(scores, plain_sizes)]
        self._best = self._best_node(scores)
        # Count links under the best node, such as a list of sources, as part of its text.
        best_subtree = {self._best} - {0}
        for idx, node in enumerate(nodes):
            if node["parent"] in best_subtree:
                best_subtree.add(idx)
                self._masses[idx] = scores[idx] * self._sizes[idx]

    def _best_node(self, scores: list[float]) -> int:
        """Return the index of the node with the largest mass among those of highest markup weight.

        A suspected boilerplate node is chosen instead if it outscores all of those nodes. Ties are
        broken by document order.
        """
        weights = [
            node["weight"] * bool(size) for node, size in zip(self._nodes, self._sizes)
        ]
        preferred = max(
            range(len(weights)), key=lambda idx: (weights[idx], self._masses[idx])
        )
        baseline = max(
            score
            for score, weight in zip(scores, weights)
            if weight == weights[preferred]
        )
        candidates = [
            idx
            for idx, w in enumerate(weights)
            if is_article_candidate(w) and scores[idx] > baseline
        ]
        return max(candidates, key=self._masses.__getitem__, default=preferred)

    def main_text(self, threshold: float) -> str:
        """Join the blocks that, along with their ancestors, reach `threshold` times the best node's score."""
        min_score = (
            threshold * self._masses[self._best] / max(self._sizes[self._best], 1)
        )
        in_article = self._article(min_score)
        masses = [
            m if inside else m * _OUTSIDE_ARTICLE_WEIGHT
            for m, inside in zip(self._masses, in_article)
        ]
        keep = [score >= min_score for score in self._composite_importance(masses)]
        for idx in self._upwards(self._best):
            keep[idx] = True
        for idx, node in enumerate(self._nodes[1:], start=1):
            keep[idx] &= keep[node["parent"]]
        meets_threshold = [
            size and mass >= min_score * size for mass, size in zip(masses, self._sizes)
        ]
        return "\n\n".join(
            text for node, text in self._texts if keep[node] and meets_threshold[node]
        )

    def _blend(self, idx: int, content_score: float) -> float:
        return (1 - _ATTENUATION) * self._importance[idx][
            "presentation"
        ] + _ATTENUATION * content_score

    def _upwards(self, idx: int) -> Iterator[int]:
        while idx >= 0:
            yield idx
            idx = self._nodes[idx]["parent"]

    def _branch_sums(self, values: list[float]) -> list[float]:
        sums = list(values)
        for idx in range(len(sums) - 1, 0, -1):
            sums[self._nodes[idx]["parent"]] += sums[idx]
        return sums

    def _composite_importance(self, masses: list[float]) -> list[float]:
        """Blend each subtree's presentation score with the mean importance of its text, bottom-up."""
        subtree_masses = list(masses)
        sizes = self._branch_sums(self._sizes)
        composite = [1.0] * len(masses)
        for idx in range(len(masses) - 1, 0, -1):
            composite[idx] = self._blend(idx, subtree_masses[idx] / max(sizes[idx], 1))
            subtree_masses[self._nodes[idx]["parent"]] += composite[idx] * sizes[idx]
        return composite

    def _article(self, min_score: float) -> list[bool]:
        """Return a mask of the nodes that belong to the article.

        The article is the smallest subtree that contains the best node, the page's own titles and
        at least half of the total mass without splitting an article element. Sibling subtrees of
        the same kind are included.
        """
        node_stats = zip(self._nodes, self._masses, self._sizes)
        title_counts = self._branch_sums(
            [node["has_title"] and m > min_score * n for node, m, n in node_stats]
        )
        subtree_masses = self._branch_sums(self._masses)
        article_root = next(
            self._nodes[idx]
            for idx in self._upwards(self._best)
            if 2 * subtree_masses[idx] >= subtree_masses[0]
            and title_counts[idx] == title_counts[0]
            and not self._nodes[idx]["in_article"]
        )
        mask = []
        for node in self._nodes:
            matches_root = (node["parent"], node["kind"]) == (
                article_root["parent"],
                article_root["kind"],
            )
            mask.append(matches_root or bool(mask and mask[node["parent"]]))
        return mask
