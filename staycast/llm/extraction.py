"""Main text extraction from web pages: score each DOM node with boosted trees, then decode the whole DOM tree.

The model predicts the log-odds that each node contains main text. Decoding then selects the most likely set of
nodes in which no node is kept without its parent. As a result, a long paragraph in a comments section is dropped
with its container, while a short one in the article is kept.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.dom import Forest, Hint, Role, normalize_whitespace
from staycast.llm.dom_features import compute_node_features
from staycast.llm.page_layouts import generate_synthetic_pages
from staycast.llm.sampling import bounded_sample
from staycast.llm.tasks import (
    Columns,
    map_texts,
    stored,
    sanitize_text,
    with_text_columns,
)
from staycast.llm.texts import Texts
from staycast.llm.trees import BoostedTrees, TreeParams, fit_trees

BLOCK_SEPARATOR = "\n\n"


def fit_extractor(
    pages: DataFrame,
    annotated_pages: Sequence[tuple[str, str]] | None = None,
    sample_size: int = 500,
    max_nodes: int = 15_000,
    params: TreeParams = TreeParams(),
) -> BoostedTrees:
    """Train the extractor on annotated pages and on weakly labelled corpus pages with unambiguous markup.

    ``annotated_pages`` holds (HTML, main text) pairs and defaults to synthetic pages from ``page_layouts``. The
    corpus contributes at most ``max_nodes`` nodes from a sample of about ``sample_size`` pages, and may be empty.
    """
    annotated_pages = (
        list(generate_synthetic_pages(1500))
        if annotated_pages is None
        else annotated_pages
    )
    forest = Forest.parse(html for html, _ in annotated_pages)
    expected_blocks = [set(text.split(BLOCK_SEPARATOR)) for _, text in annotated_pages]
    page_indices = arrays.offsets_to_row_indices(forest.page_offsets)
    is_main = [
        bool(text) and text in expected_blocks[page]
        for text, page in zip(forest.texts, page_indices)
    ]
    for host, fragments in forest.splices.items():
        unmatched_nodes = {
            node
            for node, fragment in fragments
            if normalize_whitespace([fragment])
            not in annotated_pages[page_indices[host]][1]
        }
        for node, _ in fragments:
            is_main[node] = not unmatched_nodes & {host, node}
    features = compute_node_features(forest)
    labels = forest.subtree_sums(np.array(is_main, bool)) > 0

    corpus_sample = bounded_sample(
        stored(_sample_weakly_labelled_nodes(pages, sample_size)), "features", max_nodes
    ).toArrow()
    features = np.concatenate(
        [
            features,
            arrays.list_array_to_matrix(corpus_sample["features"], features.shape[1]),
        ]
    )
    return fit_trees(
        features, np.concatenate([labels, corpus_sample["label"].to_numpy()]), params
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, in document order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. The text is
    empty if the page is null or has no article. Pages are processed independently without a shuffle, so duplicate
    rows are preserved and empty input gives empty output. Long pages are not truncated. An existing ``text``
    column is overwritten.
    """

    def extract_batch(batch: Texts) -> Columns:
        return {"text": predict_main_texts(_parse_html_batch(batch), model)}

    return with_text_columns(pages, extract_batch, "text string", source="html")


def predict_main_texts(forest: Forest, model: BoostedTrees) -> list[str]:
    blocks_by_node = forest.blocks(
        decode_tree(forest, model.logits(compute_node_features(forest)))
    )
    blocks = list(blocks_by_node.values())
    offsets = np.searchsorted(list(blocks_by_node), forest.page_offsets)
    return [
        BLOCK_SEPARATOR.join(blocks[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def decode_tree(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises the sum of ``logits`` while including each selected node's parent."""
    gains = logits.tolist()
    parents = forest.parents.tolist()
    for node in range(len(forest) - 1, -1, -1):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_pruned = np.array(gains) <= 0
    return ~is_pruned[forest.nearest(is_pruned)]


def _parse_html_batch(batch: Texts) -> Forest:
    return Forest.parse(batch[row].decode() for row in range(len(batch)))


def _sample_weakly_labelled_nodes(pages: DataFrame, sample_size: int) -> DataFrame:
    """Return node ``features`` and ``label`` for sampled pages with exactly one article and no ambiguous nodes in it."""

    def label_batch(_: object, batch: Texts) -> Columns:
        forest = _parse_html_batch(batch)
        is_article = forest.hints & Hint.ARTICLE > 0
        in_article = is_article[forest.nearest(is_article)] & ~is_article
        own_chars = np.array([len(text) for text in forest.texts])
        is_ambiguous = in_article & (
            (forest.roles == Role.BOX)
            | (forest.hints > 0)
            | (2 * forest.control_chars > own_chars)
        )
        n_titles, n_articles, n_ambiguous = (
            arrays.sum_rows(mask, forest.page_offsets)
            for mask in (
                in_article & (forest.roles == Role.TITLE),
                is_article,
                is_ambiguous,
            )
        )
        is_eligible = ((n_titles == 1) & (n_articles == 1) & (n_ambiguous == 0))[
            arrays.offsets_to_row_indices(forest.page_offsets)
        ]
        labels = forest.subtree_sums(in_article * own_chars) > 0
        return {
            "features": arrays.matrix_to_list_array(
                compute_node_features(forest)[is_eligible]
            ),
            "label": labels[is_eligible],
        }

    html = sanitize_text("html")
    n_buckets = pages.count() // sample_size + 1
    sample = (
        pages.select(html.alias("text"))
        .where(F.pmod(F.xxhash64("text"), F.lit(n_buckets)) == 0)
        .distinct()
    )
    return map_texts(sample, label_batch, "features array<float>, label boolean")
