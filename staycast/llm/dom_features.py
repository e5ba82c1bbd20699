"""DOM node features for the extraction model: subtree statistics, attribute tokens, position and siblings."""

import numpy as np

from staycast.llm import arrays
from staycast.llm.dom import Forest, Hint, Role

# Weights for selecting a page's core (main content group). Text length is divided by _DISCOUNT inside
# boilerplate, and multiplied by _BONUS inside an article or in the same group as a title.
_DISCOUNT = 50
_BONUS = 4


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    layout = _LayoutStats(forest)
    columns = (
        layout.densities()
        | layout.tokens()
        | layout.places()
        | layout.siblings()
        | layout.surroundings()
    )
    return np.array(list(columns.values()), np.float32).T


class _LayoutStats:
    """Per-node layout statistics. A text node's block is its parent element. Prose is text outside links and controls."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.nodes = np.arange(len(forest))
        self.pages = arrays.offsets_to_row_indices(forest.page_offsets)
        self.roots = forest.page_offsets[self.pages]
        self.is_text = forest.roles == Role.TEXT
        self.blocks = np.where(self.is_text, forest.parents, self.nodes)
        self.own_chars = np.fromiter(map(len, forest.texts), np.int64, len(forest))
        self.chars = forest.subtree_sums(self.own_chars)
        self.prose = forest.subtree_sums(self.own_chars - forest.control_chars)
        self.link_density = 1 - self.prose / np.maximum(self.chars, 1)
        self.prose_share = self.prose / np.maximum(self.prose[self.roots], 1)
        self.has_title = forest.subtree_sums(forest.roles == Role.TITLE) > 0
        self.in_furniture = (
            forest.nearest((forest.hints & Hint.FURNITURE > 0) & ~self.has_title)
            != self.roots
        )
        self.groups = self._groups()
        self.cores = self._cores()

    def densities(self) -> dict[str, np.ndarray]:
        forest = self.forest
        text_counts = np.maximum(forest.subtree_sums(self.is_text), 1)
        sentence_counts = forest.subtree_sums(
            np.array(
                [text.endswith((".", "!", "?", "。")) for text in forest.texts], bool
            )
        )
        return {
            "chars": self.chars,
            "chars_per_tag": self.chars
            / np.maximum(forest.subtree_sums(forest.tags), 1),
            "chars_per_text": self.chars / text_counts,
            "link_density": self.link_density,
            "prose_share": self.prose_share,
            "sentence_share": sentence_counts / text_counts,
            "has_title": self.has_title,
        }

    def tokens(self) -> dict[str, np.ndarray]:
        """Return the block's one-hot role and, for each hint, features of the nearest enclosing element with that hint."""
        forest = self.forest
        columns = {
            f"in_{role.name}": forest.roles[self.blocks] == role for role in Role
        } | {"in_TEXT": self.is_text}
        for hint in Hint:
            ancestors = forest.nearest(forest.hints & hint > 0)
            features = {
                "levels_up": forest.depths - forest.depths[ancestors],
                "prose_share": self.prose_share[ancestors],
                "apart_from_core": ~self._holds(ancestors, self.cores),
            }
            for name, values in features.items():
                columns[f"{hint.name}_{name}"] = np.where(
                    ancestors != self.roots, values, -1
                )
        return columns | {
            "in_untitled_furniture": self.in_furniture
            & (columns["FURNITURE_apart_from_core"] > 0),
            "page_has_article": forest.subtree_sums(forest.hints & Hint.ARTICLE)[
                self.roots
            ]
            > 0,
        }

    def places(self) -> dict[str, np.ndarray]:
        forest = self.forest
        contains_core = self._holds(self.nodes, self.cores)
        common_ancestors = forest.nearest(contains_core)
        titled_core_ancestors = forest.nearest(self.has_title)[self.cores]
        cumulative_titles = np.cumsum(forest.roles == Role.TITLE)
        return {
            "depth": forest.depths,
            "holds_core": contains_core,
            "levels_from_junction": forest.depths - forest.depths[common_ancestors],
            "core_levels_from_junction": forest.depths[self.cores]
            - forest.depths[common_ancestors],
            "junction_link_density": self.link_density[common_ancestors],
            "junction_in_article": forest.nearest(forest.hints & Hint.ARTICLE > 0)[
                common_ancestors
            ]
            != self.roots,
            "before_core": self.nodes < self.cores,
            "with_core_and_title": self._holds(titled_core_ancestors, self.nodes)
            & (titled_core_ancestors != self.roots),
            "after_title": np.where(
                self.has_title[self.roots],
                cumulative_titles > cumulative_titles[self.roots],
                -1,
            ),
        }

    def siblings(self) -> dict[str, np.ndarray]:
        forest = self.forest
        # A text node that accounts for all of its element's text uses that element's siblings.
        effective_nodes = np.where(
            self.chars == self.chars[self.blocks], self.blocks, self.nodes
        )
        parents = forest.parents[effective_nodes]
        parent_role_keys = forest.parents * len(Role) + forest.roles
        nodes_with_next = np.flatnonzero(forest.ends < forest.ends[forest.parents])
        prev_siblings, next_siblings = np.full((2, len(forest)), -1)
        prev_siblings[forest.ends[nodes_with_next]], next_siblings[nodes_with_next] = (
            nodes_with_next,
            forest.ends[nodes_with_next],
        )
        sibling_counts = np.bincount(forest.parents, minlength=len(forest))[parents]
        columns = {
            "siblings": sibling_counts,
            "like_sibling_share": np.bincount(parent_role_keys)[
                parent_role_keys[effective_nodes]
            ]
            / sibling_counts,
            "share_of_parent": self.chars / np.maximum(self.chars[parents], 1),
            "parent_link_density": self.link_density[parents],
            "parent_prose_share": self.prose_share[parents],
        }
        for side, adjacent in (
            ("previous", prev_siblings[effective_nodes]),
            ("next", next_siblings[effective_nodes]),
        ):
            features = {
                "chars": self.chars,
                "link_density": self.link_density,
                "role": forest.roles,
            }
            columns |= {
                f"{side}_{name}": np.where(adjacent >= 0, values[adjacent], -1)
                for name, values in features.items()
            }
        return columns

    def surroundings(self) -> dict[str, np.ndarray]:
        """Return group-level features, since blocks in the same group tend to have the same label."""
        forest, groups = self.forest, self.groups
        prose_offsets = arrays.sizes_to_offsets(self.own_chars - forest.control_chars)
        return {
            "group_has_title": self.has_title[groups],
            "group_link_density": self.link_density[groups],
            "group_prose_share": self.prose_share[groups],
            "prose_before_group": prose_offsets[groups] - prose_offsets[self.roots],
        }

    def _holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < self.forest.ends[outer])

    def _groups(self) -> np.ndarray:
        """Return each node's nearest multi-text box or layout cell, or box with an article or boilerplate hint."""
        forest = self.forest
        is_multi_text_container = np.isin(forest.roles, (Role.BOX, Role.ITEM)) & (
            forest.subtree_sums(self.is_text) > 1
        )
        has_hint = forest.hints & (Hint.ARTICLE | Hint.FURNITURE) > 0
        return forest.nearest(
            is_multi_text_container | (forest.roles == Role.BOX) & has_hint
        )

    def _cores(self) -> np.ndarray:
        """Return the core of each node's page: the group with the most weighted prose, excluding nested groups."""
        forest = self.forest
        prose = (self.own_chars - forest.control_chars).astype(float)
        prose[self.in_furniture] /= _DISCOUNT
        prose[forest.nearest(forest.hints & Hint.ARTICLE > 0) != self.roots] *= _BONUS
        weights = np.bincount(self.groups, prose, len(forest))
        weights[self.groups[forest.roles == Role.TITLE]] *= _BONUS
        return np.lexsort((-weights, self.pages))[self.roots]
