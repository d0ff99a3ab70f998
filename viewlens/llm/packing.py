"""Compact columns of numbers, with which blocks of texts and ranges of keys tell each other what they hold.

A block sends its sorted distinct keys, split by ranges, to the tasks that add up one range each, and gets an answer for
each. A key travels once for each block, however often its texts hold it, so a common one is no more work than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compresses 64-bit values by byte planes, so that the empty upper bytes of small numbers take no room."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Compresses sorted unsigned keys by their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def ranges(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Sorted keys split into ``parts`` equal ranges of all possible keys: number, first and end of each that has any."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    bounds = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    yield from ((i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b)


def record_batch(columns: dict[str, list], layout: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in layout], schema=layout)


class Groups:
    """Equal values of an array: the sorted ``distinct`` ones, and the ``slots`` of all values in them."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values, kind="stable")
        ordered = values[self.order]
        new = np.ones(len(values), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.starts = np.flatnonzero(new)
        self.distinct = ordered[self.starts]
        self.counts = np.diff(np.append(self.starts, len(values)))

    @property
    def slots(self) -> np.ndarray:
        places = np.empty(len(self.order), np.int64)
        places[self.order] = np.repeat(np.arange(len(self.starts)), self.counts)
        return places

    def reduce(self, of: np.ufunc, values: np.ndarray) -> np.ndarray:
        """``of`` (np.add, np.minimum, ...) over the ``values`` beside each distinct one."""
        return of.reduceat(values[self.order], self.starts) if len(self.starts) else values[:0]
