"""Pre-tokenization: splitting texts into the spans within which byte-pair merges are applied."""

import re
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa

from staycast.llm import arrays
from staycast.llm.characters import SPACE, classify_bytes
from staycast.llm.texts import Texts

# The split pattern of GPT-2 style vocabularies. ``find_pretoken_starts`` finds its matches for a whole batch at once.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

CONTEXT_BYTES = 8
"""Maximum number of bytes on either side of a position that determine whether a pre-token starts there."""


def find_pretoken_starts(
    texts: Texts, special_tokens: Sequence[bytes] = ()
) -> np.ndarray:
    """Return the buffer offsets at which the matches of ``SPLIT_PATTERN`` start. The matches cover all bytes.

    Each occurrence of a special token is one pre-token, and the text on either side is split independently.
    """
    special_starts, special_ends = _find_special_token_ranges(texts, special_tokens)
    data = np.concatenate([texts.data, np.zeros(CONTEXT_BYTES, np.uint8)])
    is_boundary = np.zeros(len(data), bool)
    is_boundary[np.concatenate([texts.offsets, special_starts, special_ends])] = True

    byte_classes = classify_bytes(data)
    is_start = is_boundary.copy()
    is_start[1:] |= (byte_classes[1:] != byte_classes[:-1]) & (data[:-1] != ord(" "))

    # The last character of a whitespace run starts a new pre-token when more text follows.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == SPACE) & (byte_classes[1:] != SPACE) & ~is_boundary[1:]
    )
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[
        arrays.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_start[: len(texts.data)])


class PretokenCache(dict):
    """A size-bounded cache of a function's results for short pre-tokens."""

    MAX_ENTRIES = 800_000
    MAX_BYTES = 48

    def __init__(self, compute: Callable[[bytes], Any]):
        self._compute = compute

    def __missing__(self, pretoken: bytes) -> Any:
        value = self._compute(pretoken)
        if len(pretoken) <= self.MAX_BYTES:
            if len(self) >= self.MAX_ENTRIES:
                self._forget_newer_half()
            self[pretoken] = value
        return value

    def look_up(
        self, texts: Texts, starts: np.ndarray, value_type: pa.DataType
    ) -> pa.Array:
        """Return the function's value for every pre-token in a batch. Only distinct ones are looked up in Python."""
        pretokens = arrays.to_binary_array(
            texts.data, np.append(starts, len(texts.data))
        ).dictionary_encode()
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct)), value_type).take(
            pretokens.indices
        )

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent pre-tokens appear early, so older entries are more useful."""
        for _ in range(len(self) // 2):
            self.popitem()


def unpack_token_ids(
    texts: Texts, starts: np.ndarray, packed_ids: PretokenCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's token ids and per-text offsets, given each pre-token's ids packed as little-endian int32."""
    data, offsets = arrays.get_binary_buffers(
        packed_ids.look_up(texts, starts, pa.large_binary())
    )
    return data.view("<i4"), offsets[np.searchsorted(starts, texts.offsets)] // 4


def _find_special_token_ranges(texts: Texts, tokens: Sequence[bytes]) -> np.ndarray:
    spans = []
    if tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        buffer = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(buffer, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T
