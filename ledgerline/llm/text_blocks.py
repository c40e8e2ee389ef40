"""Texts as byte arrays: the shared ground of the vectorised operators.

Arrow hands a column of texts to Python as one buffer of UTF-8 bytes with an
offset per row, so numpy can work on the bytes of many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# White space: a blank and the bytes 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
# One odd random-looking 64-bit value per byte.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, end: bytes = b""
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of whole rows of about ``block_bytes`` bytes.

    Yields the first row, the row after the last, the bytes of those rows, and
    where each row starts in them (one more entry for the end).  A null text
    counts as empty; a text longer than a block is a block of its own.  ``end``
    is put after every text, to keep neighbours apart.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if end:
        column = pc.binary_join_element_wise(column, pa.scalar(end, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class SubstringHash:
    """64-bit hashes of any substrings of one byte array, from sums over its prefixes.

    Equal substrings have equal hashes wherever they stand.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        powers, self.inverses = self._tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers) < size:
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            for name, base in (("_powers", _BASE), ("_inverses", inverse)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))
        return cls._powers, cls._inverses

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings ``[start, end)``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes, by start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverses[:len(self.sums) - length])
