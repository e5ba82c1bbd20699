"""Toxic span detection and document scoring with a conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.crf import FEATURE_BITS, LinearChainCRF, fit_crf
from staycast.llm.learning import minimise_lbfgs, sigmoid
from staycast.llm.sampling import bounded_sample, sample_labelled_texts
from staycast.llm.tasks import Columns, stored, sanitize_text, with_text_columns
from staycast.llm.texts import SPANS_TYPE, Texts
from staycast.llm.toxic_tokens import Tokens, build_span_examples, find_toxic_cues

# Prior weights for ``_extract_document_features``: a text is toxic if any of its tokens is likely to be toxic.
_PRIOR_WEIGHTS = np.array([-4.0, 6.0, 2.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the weights that map its marginals to document-level log-odds."""

    tagger: LinearChainCRF
    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 40_000
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic`` (0 or 1) from text, sampling at most ``max_labels`` labelled ids.

    The labels are document-level, so ``toxic_tokens`` first derives token labels from them; for annotated
    spans, call ``fit_tagger`` instead. See ``sampling.sample_labelled_texts`` for how null and duplicate
    labels are handled. A model trained without toxic labels flags nothing as toxic.
    """
    sample = sample_labelled_texts(docs, labels, "toxic", max_labels)
    labelled_df = stored(
        sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    tagger = fit_tagger(
        stored(
            build_span_examples(labelled_df, find_toxic_cues(labelled_df)).distinct()
        )
    )
    return ToxicityModel(tagger, _fit_document_weights(labelled_df, tagger))


def fit_tagger(examples: DataFrame, max_examples: int = 32_000) -> LinearChainCRF:
    """Fit the tagger on short passages with ``text`` and toxic ``spans`` (code point offsets, end-exclusive).

    Uses at most ``max_examples`` passages, with a quarter of that limit reserved for passages that have spans.
    """
    df = examples.select(sanitize_text("text").alias("text"), "spans")
    has_spans = F.coalesce(F.array_size("spans"), F.lit(0)) > 0
    sample = (
        bounded_sample(df.where(has_spans), "text", max_examples // 4)
        .unionByName(
            bounded_sample(
                df.where(~has_spans), "text", max_examples - max_examples // 4
            )
        )
        .toArrow()
        .sort_by("text")
    )
    tokens = Tokens.of(Texts.of(sample["text"].combine_chunks()))
    spans = sample["spans"].combine_chunks()

    # A token is toxic if its first character is inside a span. Character offsets are global across all passages.
    lengths = tokens.texts.count(tokens.texts.character_starts)
    text_offsets = arrays.sizes_to_offsets(lengths)
    row_indices = arrays.offsets_to_row_indices(arrays.get_list_offsets(spans))
    starts, ends = text_offsets[row_indices] + np.clip(
        np.array(spans.flatten().flatten(), np.int64), 0, lengths[row_indices]
    )
    token_starts = (
        text_offsets[tokens.spans.owners]
        + tokens.texts.character_ranges(tokens.spans)[0]
    )
    tags = arrays.range_mask(starts, ends, text_offsets[-1])[token_starts]
    if not tags.any():
        return LinearChainCRF(
            np.zeros(0, np.int32), np.zeros(0, np.float32), -np.inf, 0.0
        )
    return fit_crf(_hash_token_features(tokens), tags, tokens.spans.offsets)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (the probability that ``text`` is toxic) and ``toxic_spans``.

    A span is a run of tokens with toxicity probability above 0.5, given as end-exclusive code point offsets.
    Scores depend only on the text. Null and empty texts get no spans and a low score. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    A long text is tagged as a single sequence, using about 50 times its size in memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: Texts) -> Columns:
        tokens = Tokens.of(texts)
        marginals = broadcast_model.value.tagger.marginals(
            _hash_token_features(tokens), tokens.spans.offsets
        )
        starts, ends = arrays.runs(marginals > 0.5, tokens.spans.offsets)
        toxic_spans = tokens.texts.spans(
            tokens.spans.starts[starts], tokens.spans.ends[ends - 1]
        )
        return {
            "score": sigmoid(
                _extract_document_features(marginals, tokens.spans.offsets)
                @ broadcast_model.value.weights
            ),
            "toxic_spans": tokens.texts.span_lists(toxic_spans),
        }

    return with_text_columns(
        docs, score_batch, f"score double, toxic_spans {SPANS_TYPE}"
    )


def _hash_token_features(tokens: Tokens) -> np.ndarray:
    return (tokens.features() >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _extract_document_features(
    marginals: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return per-text features: intercept, maximum marginal, and log-scaled expected toxic token count and length."""
    max_marginals, expected_counts = (
        arrays.reduce_rows(ufunc, marginals, offsets) for ufunc in (np.maximum, np.add)
    )
    return np.column_stack(
        [
            np.ones(len(max_marginals)),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(np.diff(offsets) / 100),
        ]
    )


def _fit_document_weights(
    labelled_df: DataFrame, tagger: LinearChainCRF
) -> tuple[float, ...]:
    """Fit a logistic regression on the document features, with L2 regularization towards the prior weights."""
    broadcast_tagger = labelled_df.sparkSession.sparkContext.broadcast(tagger)

    def extract_features(texts: Texts) -> Columns:
        tokens = Tokens.of(texts)
        features = _extract_document_features(
            broadcast_tagger.value.marginals(
                _hash_token_features(tokens), tokens.spans.offsets
            ),
            tokens.spans.offsets,
        )
        return {"evidence": arrays.matrix_to_list_array(features)}

    training_data = (
        with_text_columns(labelled_df, extract_features, "evidence array<double>")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = arrays.list_array_to_matrix(
        training_data["evidence"], len(_PRIOR_WEIGHTS)
    )
    labels = training_data["label"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        prior_delta = weights - _PRIOR_WEIGHTS
        loss = (
            np.logaddexp(0, logits).sum()
            - logits[labels].sum()
            + prior_delta @ prior_delta / 2
        )
        return loss, (sigmoid(logits) - labels) @ features + prior_delta

    return tuple(minimise_lbfgs(objective, _PRIOR_WEIGHTS, steps=200).tolist())
