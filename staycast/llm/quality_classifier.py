"""A quality classifier: an additive model over document-level text statistics."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.additive import AdditiveModel, AdditiveParams, fit_additive_model
from staycast.llm.measures import TextMetrics
from staycast.llm.sampling import sample_labelled_texts
from staycast.llm.tasks import Columns, build_text_filter, with_text_columns
from staycast.llm.texts import Texts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_consecutive_duplicate_words(metrics: TextMetrics) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    keys = metrics.texts.word_fingerprints + metrics.texts.words.owners.view(np.uint64)
    return metrics.words_where(np.diff(keys, prepend=~keys[:1]) == 0)


FEATURES: dict[str, Callable[[TextMetrics], np.ndarray]] = {
    "words": lambda m: m.n_words,
    "words_per_line": lambda m: _safe_divide(m.n_words, m.n_lines),
    "mean_word_length": lambda m: _safe_divide(m.word_chars, m.n_words),
    "short_word_share": lambda m: _safe_divide(
        m.words_where(m.texts.words.sizes <= 3), m.n_words
    ),
    "long_word_share": lambda m: _safe_divide(
        m.words_where(m.texts.words.sizes > 20), m.n_words
    ),
    "lettered_word_share": lambda m: _safe_divide(m.n_lettered_words, m.n_words),
    "distinct_word_share": lambda m: _safe_divide(m.n_distinct_words, m.n_words),
    "top_word_share": lambda m: _safe_divide(m.n_top_word, m.n_words),
    "stutter_share": lambda m: _safe_divide(
        _count_consecutive_duplicate_words(m), m.n_words
    ),
    "repeat_word_share": lambda m: _safe_divide(m.n_repeat_words, m.n_words),
    "repeated_line_share": lambda m: _safe_divide(m.n_dup_lines, m.n_lines),
    "symbols_per_word": lambda m: _safe_divide(m.n_symbols, m.n_words),
    "full_stops_per_word": lambda m: _safe_divide(m.count_of("."), m.n_words),
    "commas_per_word": lambda m: _safe_divide(m.count_of(",;:"), m.n_words),
    "exclamations_per_word": lambda m: _safe_divide(m.count_of("!?"), m.n_words),
    "capital_share": lambda m: _safe_divide(m.count_between("A", "Z"), m.word_chars),
    "digit_share": lambda m: _safe_divide(m.count_between("0", "9"), m.word_chars),
}


def compute_text_features(texts: Texts) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    metrics = TextMetrics(texts)
    return np.column_stack([feature(metrics) for feature in FEATURES.values()]).astype(
        np.float32
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    params: AdditiveParams = AdditiveParams(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (1 good, 0 bad) on a sample of at most ``max_labels`` labelled ids.

    Features are computed on the executors and collected without the text, one row per id. See
    ``sampling.sample_labelled_texts`` for how null and duplicate labels are handled. With no labels, the model
    scores every text 0.5.
    """

    def extract_features(texts: Texts) -> Columns:
        return {"features": arrays.matrix_to_list_array(compute_text_features(texts))}

    training_data = (
        with_text_columns(
            sample_labelled_texts(docs, labels, "quality", max_labels),
            extract_features,
            "features array<float>",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_additive_model(
        arrays.list_array_to_matrix(training_data["features"], len(FEATURES)),
        training_data["label"].to_numpy(),
        params,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the ``score`` column: the probability that ``text`` is of good quality.

    The score depends only on the text, and null text is treated as empty. Rows are scored independently without
    a shuffle, so duplicate rows are preserved and empty input gives empty output. A long text is processed
    whole and needs about 20 times its size in memory.
    """
    return with_text_columns(
        docs,
        lambda texts: {"score": model.chances(compute_text_features(texts))},
        "score double",
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.where(
        build_text_filter(
            docs, lambda texts: model.chances(compute_text_features(texts)) >= threshold
        )
    )
