"""Content-defined chunking with a gear rolling hash.

Chunk boundaries depend only on the surrounding words. An insertion therefore affects only adjacent chunks,
and a passage is split the same way regardless of its position or whitespace.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from staycast.llm import arrays
from staycast.llm.texts import Texts

GEAR_TABLE = arrays.mix64(np.arange(256)).astype(np.uint16)
WINDOW_BYTES = 16
# Maximum number of words that fit in the hash window, counting one space per word.
HASHED_WORDS = WINDOW_BYTES // 2


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte.

    A byte is shifted out after 16 bytes. The recurrence is unrolled by doubling: the hash of 2n bytes is
    computed from two hashes of n bytes.
    """
    hashes, span = GEAR_TABLE.take(data), 1
    while span < WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def max_chunk_length(passage_words: int) -> int:
    """Return the largest chunk length that guarantees two context-independent boundaries in ``passage_words`` words."""
    if passage_words <= HASHED_WORDS:
        raise ValueError(f"a passage must have more than {HASHED_WORDS} words")
    return (passage_words - HASHED_WORDS + 1) // 2


@dataclass(frozen=True)
class Chunks:
    """Word chunks for a batch of texts. Chunk ``i`` covers the word range ``[bounds[i], bounds[i + 1])``."""

    texts: Texts
    bounds: np.ndarray
    anchors: np.ndarray
    """For each word, the first chunk whose start is independent of earlier words; -1 near the end of a text."""

    @classmethod
    def of(cls, texts: Texts, max_words: int) -> "Chunks":
        """Split texts after the word with the minimum gear hash (rightmost on ties) in each ``max_words`` window.

        This is winnowing (Schleimer, Wilkerson and Aiken, 2003). Unlike a bit mask with a forced split, it limits
        chunk length without depending on the previous boundary. Chunks average half the maximum length.
        """
        words = texts.words
        indices = np.arange(len(words))
        ends = np.cumsum(words.sizes)
        normalized = np.insert(texts.data[~texts.blanks], ends, ord(" "))
        keys = (
            gear_hashes(normalized)[ends + indices].astype(np.int64) * len(words)
            + indices[::-1]
        )

        window_size = HASHED_WORDS - 1 + max_words
        window_starts = texts.window_starts(window_size)
        num_windows = max(len(words) - window_size + 1, 0)
        min_keys = reduce(
            np.minimum,
            (keys[i : i + num_windows] for i in range(HASHED_WORDS - 1, window_size)),
        )
        cut_points = len(words) - min_keys[window_starts] % len(words)

        is_boundary = np.zeros(len(words) + 1, bool)
        anchors = np.full(len(words), -1)
        is_boundary[words.offsets] = is_boundary[cut_points] = True
        anchors[window_starts] = np.cumsum(is_boundary)[cut_points] - 1
        return cls(texts, np.flatnonzero(is_boundary), anchors)

    def digests(self, chunk_indices: np.ndarray) -> np.ndarray:
        """Hash anchor chunks with the words that determined their start, so short chunks do not match by chance."""
        return self.texts.phrase_fingerprints(
            self.bounds[chunk_indices] - HASHED_WORDS, self.bounds[chunk_indices + 1]
        )
