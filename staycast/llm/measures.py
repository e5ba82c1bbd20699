"""Document-level text statistics for the quality rules and the quality classifier."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycast.llm import arrays
from staycast.llm.texts import Texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


class TextMetrics:
    """Lazily computed counts for each text in a batch. All counts are 0 for an empty text."""

    def __init__(self, texts: Texts):
        self.texts = texts

    def count_of(self, characters: str) -> np.ndarray:
        return self.texts.count(self.texts.among(characters))

    def count_between(self, first: str, last: str) -> np.ndarray:
        return self.texts.count(self.texts.between(first, last))

    def words_where(self, mask: np.ndarray) -> np.ndarray:
        return arrays.sum_rows(mask, self.texts.words.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.texts.words.per_text

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self.texts.count(self.texts.character_starts & ~self.texts.blanks)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count_of(SYMBOLS)

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words containing an ASCII letter or any non-ASCII character."""
        texts = self.texts
        is_letter = (
            texts.between("a", "z") | texts.between("A", "Z") | (texts.data >= 0x80)
        )
        return self.words_where(texts.holding(texts.words, is_letter))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self.texts.lines.per_text

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        lines = self.texts.lines
        keys = self.texts.fingerprints(lines.starts, lines.ends) + arrays.mix64(
            lines.owners
        )
        _, first_indices = np.unique(keys, return_index=True)
        return self.n_lines - np.bincount(
            lines.owners[first_indices], minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a 5-gram that repeats within the text, including its first occurrence."""
        words = self.texts.words
        ngram_starts, hashes = self.texts.windows(REPEAT_WINDOW)
        keys = hashes + words.owners[ngram_starts].view(np.uint64)
        sorted_keys = np.sort(keys)
        duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        duplicate_starts = ngram_starts[
            pc.is_in(pa.array(keys), duplicate_keys).to_numpy(zero_copy_only=False)
        ]
        return self.words_where(
            arrays.range_mask(
                duplicate_starts, duplicate_starts + REPEAT_WINDOW, len(words)
            )
        )

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return np.diff(self._word_frequencies[1])

    @cached_property
    def n_top_word(self) -> np.ndarray:
        """Number of occurrences of the most frequent word."""
        return arrays.reduce_rows(np.maximum, *self._word_frequencies)

    @cached_property
    def _word_frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Count of each distinct word, with per-text offsets. The keys' high bits hold the text index to group by text."""
        words = self.texts.words
        text_bits = np.uint64(len(self.texts).bit_length())
        keys = np.sort(
            words.owners.view(np.uint64) << (64 - text_bits)
            | self.texts.word_fingerprints >> text_bits
        )
        run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return np.diff(run_starts, append=len(keys)), run_starts.searchsorted(
            words.offsets
        )
