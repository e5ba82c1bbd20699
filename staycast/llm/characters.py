"""Unicode character classification for UTF-8 buffers."""

from functools import cache

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
_NUM_CODE_POINTS = 0x110000


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. Bytes of a truncated character are ``OTHER``."""
    table = _build_char_class_table()
    classes = np.frombuffer(
        bytearray(data).translate(table[:0x80].tobytes() + bytes([OTHER]) * 0x80),
        np.uint8,
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = np.digitize(data[lead_offsets], (0xE0, 0xF0)) + 2
    for width in (2, 3, 4):
        positions = (
            lead_offsets[(widths == width) & (lead_offsets + width <= len(data))]
            + np.arange(width)[:, None]
        )
        positions = positions[:, (data[positions[1:]] & 0xC0 == 0x80).all(axis=0)]
        code_points = data[positions[0]].astype(np.int64) & (0x7F >> width)
        for continuation_offsets in positions[1:]:
            code_points = code_points << 6 | data[continuation_offsets] & 0x3F
        classes[positions] = table.take(code_points, mode="clip")
    return classes


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(_NUM_CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table
