"""Vectorised words and hashes over whole Arrow text columns.

Tasks read a text column as one byte array with document offsets, so no Python string is made per
document or per word. Bytes are worked on in blocks of documents; a document is never cut, so one
block is at most ``BLOCK_BYTES`` or one document long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Rows that one call of ``shingle_sets`` takes, as a power of two.
ROW_BITS = 10

ODD = np.uint64(0x9E3779B97F4A7C15)

#: Byte classes of the two word rules: anything but ASCII white space, and letters, digits or
#: anything beyond ASCII.
_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: One random 64-bit value per byte; A-Z count as a-z in FOLDED.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
FOLDED = EXACT[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offsets of its rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES, rows: int = 1 << ROW_BITS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes (or one row) and at most ``rows`` rows."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = max(start + 1, min(end, start + rows, n))
        yield start, end
        start = end


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown when asked for more."""

    def __init__(self, base: int = 0xD1342543DE82EF95) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> Powers:
        if n > len(self.up):
            n = 1 << (n - 1).bit_length()
            factors = np.full(n, self.base, np.uint64), np.full(n, self.inverse, np.uint64)
            factors[0][0] = factors[1][0] = 1
            self.up, self.down = (np.multiply.accumulate(f) for f in factors)
        return self


def prefix_hashes(data: np.ndarray, powers: Powers, values: np.ndarray = EXACT) -> np.ndarray:
    """Polynomial prefix hashes: item i sums ``values[byte] * base**position`` over the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers.to(len(data) + 1).up[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the byte ranges [start, end): equal for equal bytes wherever they stand."""
    return (prefix[ends] - prefix[starts]) * powers.down[starts]


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of the byte class ``kind`` in each row, and row offsets into them."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(
    data: np.ndarray, offsets: np.ndarray, powers: Powers, kind: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each row, and the row offsets into them."""
    starts, ends, at = word_spans(data, offsets, kind)
    return mix(span_hashes(prefix_hashes(data, powers, FOLDED), starts, ends, powers)), at


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, powers: Powers, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending, and the row offsets into them.

    A shingle is ``size`` consecutive words; a row of fewer words is one shingle, and a row without
    words has none. Takes up to ``2**ROW_BITS`` rows; the other bits hold the hash, which is the same
    in every call.
    """
    hashes, at = words(data, offsets, powers)
    counts = np.diff(at)
    rows = len(counts)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        rolled[: len(hashes) - k] += hashes[k:] * powers.up[k + 1 : k + 2]
    n = np.where(counts >= size, counts - size + 1, 0)
    first = np.repeat(at[:-1] - np.concatenate(([0], np.cumsum(n)[:-1])), n)
    picked = mix(rolled[np.arange(int(n.sum())) + first])
    owner = np.repeat(np.arange(rows), n)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [
            mix(np.sum(hashes[at[r] : at[r + 1]] * powers.up[1 : counts[r] + 1], keepdims=True) ^ (ODD >> np.uint64(counts[r])))
            for r in short
        ]
        picked, owner = np.concatenate([picked, *whole]), np.concatenate([owner, short])
    bits = np.uint64(ROW_BITS)
    keys = (owner.astype(np.uint64) << (np.uint64(64) - bits)) | (picked >> bits)
    keys.sort()
    keys = keys[np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))]
    edges = np.searchsorted(keys >> (np.uint64(64) - bits), np.arange(rows + 1, dtype=np.uint64))
    return keys << bits, edges
