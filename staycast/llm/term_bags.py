"""Term extraction, bag-of-words encoding and BM25 scoring against a block of search items."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staycast.llm import arrays
from staycast.llm.texts import Spans, Texts

# A term with frequency tf contributes its weight times (SCALE * tf) div (TF_FACTOR * tf + LENGTH_FACTOR * m). This is
# BM25 in integer arithmetic with k1 = 2, where m is the length norm in percent.
SCALE = 1_000_000_000
TF_FACTOR = 1000
LENGTH_FACTOR = 20


def extract_terms(texts: Texts) -> tuple[Spans, pa.DictionaryArray]:
    """Tokenize into maximal runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    lowercased = texts.lower_ascii()
    in_term = (
        lowercased.between("a", "z")
        | lowercased.between("0", "9")
        | (lowercased.data >= 0x80)
    )
    spans = lowercased.runs(in_term)
    return (
        spans,
        arrays.to_binary_array(
            lowercased.data[in_term], arrays.sizes_to_offsets(spans.sizes)
        ).dictionary_encode(),
    )


@dataclass(frozen=True)
class Bags:
    """Bags of words in CSR layout: each row's distinct term ids in ascending order, with their counts."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def tally(
        cls, row_indices: np.ndarray, term_ids: np.ndarray, num_rows: int
    ) -> "Bags":
        packed_keys, counts = np.unique(
            row_indices.astype(np.int64) << 32 | term_ids, return_counts=True
        )
        return cls(
            packed_keys & 0xFFFFFFFF,
            counts,
            np.searchsorted(packed_keys >> 32, np.arange(num_rows + 1)),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Bags":
        data, offsets = arrays.get_binary_buffers(packed)
        pairs = data.view("<u4").astype(np.int64)
        return cls(pairs[::2], pairs[1::2], offsets // 8)

    def pack(self) -> pa.Array:
        """Serialize each row to a byte string. Two strings are equal if and only if their bags are equal."""
        return arrays.to_binary_array(
            np.column_stack([self.terms, self.counts]).astype("<u4").ravel(),
            2 * self.offsets,
        )


@dataclass(frozen=True)
class ItemBlock:
    """A block of search items with a shared vocabulary. ``holders`` is the inverted index from terms to items."""

    item_ids: np.ndarray
    vocabulary: dict[bytes, int]
    holders: Bags

    @classmethod
    def of(cls, item_ids: Sequence[int], texts: Sequence[str]) -> "ItemBlock":
        """Build a block, merging texts with the same id into one item."""
        distinct_ids, item_indices = np.unique(item_ids, return_inverse=True)
        spans, terms = extract_terms(Texts.of(texts))
        vocabulary = {
            term: term_id for term_id, term in enumerate(terms.dictionary.to_pylist())
        }
        return cls(
            distinct_ids,
            vocabulary,
            Bags.tally(
                terms.indices.to_numpy(), item_indices[spans.owners], len(vocabulary)
            ),
        )

    def restrict(self, texts: Texts) -> tuple[np.ndarray, Bags]:
        """Return each text's total term count and its bag of in-vocabulary terms."""
        spans, terms = extract_terms(texts)
        term_ids = np.array(
            [self.vocabulary.get(term, -1) for term in terms.dictionary.to_pylist()],
            np.int64,
        )
        term_ids = term_ids[terms.indices.to_numpy()]
        return spans.per_text, Bags.tally(
            spans.owners[term_ids >= 0], term_ids[term_ids >= 0], len(texts)
        )

    def work(self, bags: Bags) -> np.ndarray:
        """Return the cost of scoring each bag, measured in array elements."""
        return arrays.sum_rows(
            np.diff(self.holders.offsets)[bags.terms], bags.offsets
        ) + len(self.item_ids)

    def scores(
        self, bags: Bags, length_norms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the BM25 score matrix, with one row per bag and one column per item."""
        row_indices = arrays.offsets_to_row_indices(bags.offsets)
        saturated_tf = (
            SCALE
            * bags.counts
            // (TF_FACTOR * bags.counts + LENGTH_FACTOR * length_norms[row_indices])
        )
        posting_starts = self.holders.offsets[bags.terms]
        posting_counts = self.holders.offsets[bags.terms + 1] - posting_starts
        flat_indices = (
            np.repeat(row_indices * len(self.item_ids), posting_counts)
            + self.holders.terms[arrays.concat_ranges(posting_starts, posting_counts)]
        )
        scores = np.zeros(len(length_norms) * len(self.item_ids), np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(weights[bags.terms] * saturated_tf, posting_counts),
        )
        return scores.reshape(len(length_norms), -1)
