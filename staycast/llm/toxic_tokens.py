"""Tokenization for the toxicity tagger, and weak span labels derived from document-level labels.

A cue is a word, a word prefix or a bigram. It is toxic if most of the documents containing it are toxic, at a rate
significantly above chance. A token in a toxic document is labelled toxic if its word or one of its prefixes is a
toxic cue, or if it forms a toxic bigram with a token that is not toxic on its own.
"""

from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.characters import LETTER, NUMBER, classify_bytes
from staycast.llm.key_filter import split_by_bloom_filter
from staycast.llm.tasks import Columns, map_texts, stored
from staycast.llm.texts import SPANS_TYPE, Spans, Texts

_STEM_BYTES = (3, 4, 5, 6, 7, 8)


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric tokens in lowercased texts. Lowercasing preserves code point offsets."""

    texts: Texts
    spans: Spans

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        lowercased = Texts.of(
            pc.utf8_lower(
                arrays.to_binary_array(texts.data, texts.offsets).view(
                    pa.large_string()
                )
            )
        )
        char_classes = classify_bytes(lowercased.data)
        return cls(
            lowercased,
            lowercased.runs((char_classes == LETTER) | (char_classes == NUMBER)),
        )

    @cached_property
    def words(self) -> np.ndarray:
        return self.texts.fingerprints(self.spans.starts, self.spans.ends)

    def beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` positions from each token (lead/lag), or zero if that is outside its text."""
        row_indices = self.spans.owners
        positions = np.arange(len(row_indices)) + offset
        in_bounds = (positions >= self.spans.offsets[row_indices]) & (
            positions < self.spans.offsets[row_indices + 1]
        )
        return np.roll(values, -offset) * in_bounds

    def cues(self) -> np.ndarray:
        """Return cue hashes, one column per token. Rows are the word, its prefixes and its bigram with the next word."""
        leading_bytes = self.texts.lanes(self.spans.starts, self.spans.sizes)
        salts = arrays.mix64(np.array(_STEM_BYTES))
        masks = (np.uint64((1 << 8 * size) - 1) for size in _STEM_BYTES)
        prefixes = (
            arrays.mix64((leading_bytes & mask) + salt)
            for mask, salt in zip(masks, salts)
        )
        bigrams = arrays.mix64(
            self.words * arrays.GOLDEN_GAMMA + self.beside(self.words, 1)
        )
        return np.array([self.words, *prefixes, bigrams])

    def features(self) -> np.ndarray:
        """Return each token's cues plus hashes of the preceding bigram, the previous word and the next word."""
        cues = self.cues()
        context = np.array(
            [
                self.beside(cues[-1], -1),
                self.beside(self.words, -1),
                self.beside(self.words, 1),
            ]
        )
        return np.concatenate(
            [
                cues,
                arrays.mix64(
                    context + np.arange(len(context), dtype=np.uint64)[:, None]
                ),
            ]
        )


def find_toxic_cues(
    labelled_df: DataFrame, min_toxic_rate: float = 0.7, max_cues: int = 4_000_000
) -> np.ndarray:
    """Return the hashes of the toxic cues in a bounded sample with ``text`` and boolean ``label`` columns.

    A single toxic document must not make its benign words look toxic, whether it repeats them or is itself duplicated.
    A cue's context in a text is therefore summarized by the minimum hash of its neighbouring words over all
    occurrences. Duplicates and near-duplicates share this hash, and only distinct contexts count as evidence.
    Raises ``ValueError`` if more than ``max_cues`` cues are found.
    """
    weights = F.lit(1), F.octet_length("text")
    weighted_rates = [
        F.try_divide(F.sum(weight * F.col("label").cast("long")), F.sum(weight))
        for weight in weights
    ]
    # A benign cue's expected toxic rate is the per-document rate if it is common, or the per-byte rate if it is rare.
    base_rate = labelled_df.agg(F.greatest(*weighted_rates)).first()[0]
    toxic_counts = stored(
        map_texts(
            labelled_df.where("label").select("text"),
            _extract_cue_occurrences,
            "cue long, use int",
        )
        .repartition("cue")
        .groupBy("cue")
        .agg(F.count("*").alias("toxic"), F.count_distinct("use").alias("uses"))
        .where("uses > 1")
    )
    num_candidates = toxic_counts.count()
    if not num_candidates or base_rate == 1:
        return np.zeros(0, np.uint64)
    clean_counts = map_texts(
        labelled_df.where("NOT label").select("text"),
        _count_cue_doc_frequencies,
        "cue long, clean long",
    )
    clean_counts = (
        split_by_bloom_filter(clean_counts, toxic_counts, ["cue"])[0]
        .groupBy("cue")
        .agg(F.sum("clean").alias("clean"))
    )

    # Binomial likelihood-ratio test against the base rate, with a threshold at which no false positives are expected
    # across all candidates.
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.coalesce("clean", F.lit(0)))
    clean_term = F.when(
        toxic_rate < 1, (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = (
        F.col("uses")
        / toxic_rate
        * (toxic_rate * F.log(toxic_rate / base_rate) + clean_term)
    )
    is_significant = F.when(
        toxic_rate >= max(min_toxic_rate, (1 + base_rate) / 2),
        log_likelihood_ratio > log(num_candidates),
    )
    cues = (
        toxic_counts.join(clean_counts, "cue", "left")
        .where(is_significant)
        .select("cue")
        .limit(max_cues + 1)
        .toArrow()
    )
    if len(cues) > max_cues:
        raise ValueError(f"the labels give more than max_cues={max_cues} toxic cues")
    return cues["cue"].to_numpy().view(np.uint64)


def build_span_examples(
    labelled_df: DataFrame, cues: np.ndarray, excerpt_tokens: int = 16
) -> DataFrame:
    """Split labelled documents into lowercased excerpts, each with its ``text`` and toxic token ``spans``.

    Excerpts are the sampling unit for the tagger's training data. Texts are split every ``excerpt_tokens`` tokens,
    except inside or next to a toxic span, so every span keeps its neighbouring tokens.
    """
    broadcast_cues = labelled_df.sparkSession.sparkContext.broadcast(pa.array(cues))

    def split_into_excerpts(batch: pa.RecordBatch, texts: Texts) -> Columns:
        tokens = Tokens.of(texts)
        spans, token_cues = tokens.spans, tokens.cues()
        matches = (
            pc.is_in(pa.array(token_cues.ravel()), broadcast_cues.value)
            .to_numpy(zero_copy_only=False)
            .reshape(token_cues.shape)
        )
        is_toxic_unigram = matches[:-1].any(axis=0)
        starts_toxic_bigram = (
            matches[-1] & ~is_toxic_unigram & ~tokens.beside(is_toxic_unigram, 1)
        )
        is_toxic = (
            is_toxic_unigram
            | starts_toxic_bigram
            | tokens.beside(starts_toxic_bigram, -1)
        )
        is_toxic &= batch["label"].to_numpy(zero_copy_only=False)[spans.owners]
        positions = np.arange(len(spans)) - spans.offsets[spans.owners]
        split_offsets = spans.starts[
            (positions > 0)
            & (positions % excerpt_tokens == 0)
            & ~is_toxic
            & ~tokens.beside(is_toxic, -1)
        ]
        excerpts = Texts(
            tokens.texts.data, np.union1d(tokens.texts.offsets, split_offsets)
        )
        return {
            "text": arrays.to_binary_array(excerpts.data, excerpts.offsets),
            "spans": excerpts.span_lists(
                excerpts.spans(spans.starts[is_toxic], spans.ends[is_toxic])
            ),
        }

    return map_texts(
        labelled_df.select("text", "label"),
        split_into_excerpts,
        f"text string, spans {SPANS_TYPE}",
    )


def _extract_cue_occurrences(_: pa.RecordBatch, texts: Texts) -> Columns:
    """Return one row per (text, cue) pair, with the minimum hash of the words around its occurrences."""
    tokens, results = Tokens.of(texts), []
    cues = tokens.cues()
    for cue_type, cue_hashes in enumerate(cues):
        next_words = tokens.beside(tokens.words, 2 if cue_type == len(cues) - 1 else 1)
        context_hashes = arrays.mix64(
            tokens.beside(tokens.words, -1) - next_words
        ).astype(np.int32)
        occurrences = pa.table(
            {
                "cue": cue_hashes.view(np.int64),
                "text": tokens.spans.owners,
                "around": context_hashes,
            }
        )
        results.append(
            occurrences.group_by(["cue", "text"], use_threads=False).aggregate(
                [("around", "min")]
            )
        )
    cue_contexts = pa.concat_tables(results)
    return {
        "cue": cue_contexts["cue"].to_numpy(),
        "use": cue_contexts["around_min"].to_numpy(),
    }


def _count_cue_doc_frequencies(_: pa.RecordBatch, texts: Texts) -> Columns:
    """Return the document frequency of each cue in a batch."""
    tokens, results = Tokens.of(texts), []
    for cue_hashes in tokens.cues():
        occurrences = pa.table(
            {"cue": cue_hashes.view(np.int64), "text": tokens.spans.owners}
        )
        distinct_pairs = occurrences.group_by(
            ["cue", "text"], use_threads=False
        ).aggregate([])
        results.append(np.unique(distinct_pairs["cue"].to_numpy(), return_counts=True))
    return dict(zip(("cue", "clean"), map(np.concatenate, zip(*results))))
