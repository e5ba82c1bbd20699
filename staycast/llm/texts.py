"""Text batches backed by a single UTF-8 buffer, for vectorized word and line splitting."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from staycast.llm import arrays

SLICE_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch's buffer. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return arrays.offsets_to_row_indices(self.offsets)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | Sequence[str | None]) -> "Texts":
        """Build a batch from strings, treating nulls as empty strings."""
        return cls(
            *arrays.get_binary_buffers(
                strings
                if isinstance(strings, pa.Array)
                else pa.array(strings, pa.string())
            )
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def slices(self, target_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        """Yield smaller batches of whole texts to bound the memory used by per-byte arrays."""
        for row_slice in arrays.iter_row_slices(self.sizes, target_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> "Texts":
        return Texts.of(arrays.to_binary_array(self.data, self.offsets).filter(mask))

    def lower_ascii(self) -> "Texts":
        return Texts(self.data | self.between("A", "Z") * np.uint8(0x20), self.offsets)

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive ASCII range."""
        return (self.data >= ord(first)) & (self.data <= ord(last))

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        mask = np.zeros(len(self.data), bool)
        for code in characters.encode("ascii"):
            mask |= self.data == code
        return mask

    @cached_property
    def blanks(self) -> np.ndarray:
        return self.between("\t", "\r") | self.among(" ")

    @cached_property
    def character_starts(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return arrays.sum_rows(mask, self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group byte ranges by text. The ranges must be non-empty and in ascending order."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        return self.spans(*arrays.runs(mask, self.offsets))

    @cached_property
    def words(self) -> Spans:
        """Spans of the words, delimited by ASCII whitespace."""
        return self.runs(~self.blanks)

    @cached_property
    def lines(self) -> Spans:
        """Spans of the non-blank lines, delimited by line feeds."""
        lines = self.runs(~self.among("\n"))
        non_blank = self.holding(lines, ~self.blanks)
        return self.spans(lines.starts[non_blank], lines.ends[non_blank])

    def holding(self, spans: Spans, mask: np.ndarray) -> np.ndarray:
        """Return whether each span contains a byte selected by ``mask``, which must be false between spans."""
        return np.logical_or.reduceat(mask, spans.starts)

    def character_ranges(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte spans to start and end code point offsets within their own text."""
        continuation_positions = np.flatnonzero(~self.character_starts)
        text_starts, starts, ends = (
            positions - np.searchsorted(continuation_positions, positions)
            for positions in (self.offsets[spans.owners], spans.starts, spans.ends)
        )
        return starts - text_starts, ends - text_starts

    def span_lists(self, spans: Spans) -> pa.ListArray:
        """Return each text's spans as code point offsets in a ``SPANS_TYPE`` column."""
        starts, ends = self.character_ranges(spans)
        return arrays.to_list_array(
            arrays.to_struct_array(start=starts, end=ends), spans.offsets
        )

    def lanes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read the first eight bytes of each range as a zero-padded little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return (
            np.ndarray(len(self.data), "<u8", padded, strides=(1,))[starts]
            & _LANE_MASKS[np.minimum(sizes, 8)]
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range by summing its mixed, position-salted 8-byte lanes."""
        sizes = ends - starts
        lane_offsets = arrays.sizes_to_offsets((sizes + 7) >> 3)
        range_indices = arrays.offsets_to_row_indices(lane_offsets)
        byte_offsets = (
            np.arange(len(range_indices)) - lane_offsets[range_indices]
        ) << 3
        remaining_bytes = sizes[range_indices] - byte_offsets
        lanes = self.lanes(starts[range_indices] + byte_offsets, remaining_bytes)
        lanes += remaining_bytes.view(np.uint64) * arrays.GOLDEN_GAMMA
        prefix_sums = np.cumsum(arrays.mix64(lanes))
        return np.diff(prefix_sums[lane_offsets[1:] - 1], prepend=np.uint64(0))

    @cached_property
    def word_fingerprints(self) -> np.ndarray:
        return self.fingerprints(self.words.starts, self.words.ends)

    def phrase_fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a whitespace-insensitive 64-bit hash of each word range, in constant time per range."""
        prefix_sums, inverse_powers = self._polynomial
        return arrays.mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash tables: prefix sums of word hashes weighted by powers of an odd base, and the inverse powers."""
        bases = int(arrays.GOLDEN_GAMMA), pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64)
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.words), base, np.uint64)) for base in bases
        )
        return (
            np.insert(np.cumsum(self.word_fingerprints * powers), 0, 0),
            inverse_powers,
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every ``width``-word sliding window within a text."""
        row_indices = self.words.owners
        return np.flatnonzero(
            row_indices[: max(len(row_indices) - width + 1, 0)]
            == row_indices[width - 1 :]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and 64-bit hash of every ``width``-word sliding window within a text."""
        num_windows = max(len(self.words) - width + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            hashes *= arrays.GOLDEN_GAMMA
            hashes += self.word_fingerprints[offset : offset + num_windows]
        starts = self.window_starts(width)
        return starts, arrays.mix64(hashes[starts])
