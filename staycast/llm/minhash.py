"""Word shingle sets, circulant MinHash signatures, and exact Jaccard comparison within a block of sets."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import xxhash

from staycast.llm import arrays
from staycast.llm.texts import Texts

# Multipliers from MurmurHash3's 32-bit finaliser. Both are odd, so each permutes the 32-bit integers.
_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_CACHED_SHINGLES = 1 << 15


@dataclass(frozen=True)
class MinHashParams:
    """MinHash LSH parameters. Two texts match if their shingle sets have Jaccard similarity >= ``percent`` / 100.

    The number of bands is chosen so that a pair exactly at the threshold has a false negative probability of
    at most ``miss_chance``. The probability is much lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            ceil(log(self.miss_chance) / log(band_miss_prob)) if band_miss_prob else 1
        )

    def links(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields an empty set.
        """
        texts = texts.lower_ascii()
        words = texts.words
        window_starts, hashes = texts.windows(width)
        bounds = window_starts.searchsorted(words.offsets)
        sets = []
        for row, word_count in enumerate(words.per_text):
            if 0 < word_count < width:
                fingerprints = texts.word_fingerprints[
                    words.offsets[row] : words.offsets[row + 1]
                ]
                sets.append(
                    np.array([xxhash.xxh3_64_intdigest(fingerprints)], np.uint64)
                )
            else:
                ordered = np.sort(hashes[bounds[row] : bounds[row + 1]])
                sets.append(
                    np.concatenate(
                        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
                    )
                )
        return cls(
            np.concatenate(sets),
            arrays.sizes_to_offsets(np.array([len(shingles) for shingles in sets])),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Identical sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def signatures(self, length: int) -> np.ndarray:
        """Compute circulant MinHash signatures (Li and Li, 2022), one row per set. Empty sets get all zeros.

        All coordinates derive from two permutations of the 32-bit integers. The first is applied once to remove
        structure from the input. Coordinate k is the minimum under the second, circularly shifted by k positions.
        """
        signatures = np.zeros((len(self.sizes), length), np.uint32)
        positions = _first_permutation((self.hashes >> np.uint64(32)).astype(np.uint32))
        for chunk in arrays.iter_row_slices(self.sizes, _CACHED_SHINGLES):
            non_empty_rows = chunk.start + np.flatnonzero(self.sizes[chunk])
            starts = self.offsets[non_empty_rows] - self.offsets[chunk.start]
            shifted = positions[self.offsets[chunk.start] : self.offsets[chunk.stop]]
            for coordinate in range(length):
                shifted -= np.uint32(1)
                signatures[non_empty_rows, coordinate] = np.minimum.reduceat(
                    _second_permutation(shifted), starts
                )
        return signatures

    def band_keys(self, params: MinHashParams) -> np.ndarray:
        """Hash each band of each set's signature to a 64-bit LSH bucket key."""
        signatures = self.signatures(params.bands * params.band_rows)
        bands = signatures.reshape(-1, params.bands, params.band_rows)
        keys = arrays.mix64(np.arange(params.bands))
        for row in range(params.band_rows):
            keys = arrays.mix64(keys + bands[:, :, row])
        return keys.view(np.int64)

    def components(self, params: MinHashParams) -> np.ndarray:
        """Label each set with the lowest index in its connected component of matching sets.

        Each set is compared only with unvisited sets, and only if both have enough non-unique shingles to reach
        the threshold. This keeps the runtime roughly linear for both near-duplicate and unrelated texts.
        """
        _, shingle_ids, frequencies = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[shingle_ids] > 1
        sizes = self.sizes
        shingle_ids = shingle_ids[is_shared]
        shared_sizes = arrays.sum_rows(is_shared, self.offsets)
        offsets = arrays.sizes_to_offsets(shared_sizes)

        roots = np.arange(len(sizes))
        in_current_set = np.zeros(len(frequencies), bool)
        unvisited = np.flatnonzero(
            (sizes > 0) & (100 * shared_sizes >= params.percent * sizes)
        )
        stack: list[int] = []
        while len(unvisited):
            if not stack:
                stack, unvisited = [unvisited[0]], unvisited[1:]
            row = stack.pop()
            max_overlap = np.minimum(shared_sizes[unvisited], shared_sizes[row])
            candidates = unvisited[
                params.links(max_overlap, sizes[unvisited] + sizes[row])
            ]
            current_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_current_set[current_shingles] = True
            hits = in_current_set[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], shared_sizes[candidates])
                ]
            ]
            in_current_set[current_shingles] = False
            overlap = arrays.sum_rows(
                hits, arrays.sizes_to_offsets(shared_sizes[candidates])
            )
            matches = candidates[params.links(overlap, sizes[candidates] + sizes[row])]
            roots[matches] = roots[row]
            stack += matches.tolist()
            unvisited = unvisited[roots[unvisited] == unvisited]
        return roots


def _first_permutation(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint32(13)) * _MULTIPLIERS[1]
    return values ^ values >> np.uint32(16)


def _second_permutation(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIERS[0]
    values ^= values >> np.uint32(16)
    values *= _MULTIPLIERS[1]
    return values
