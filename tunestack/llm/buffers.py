"""Array arithmetic on the bytes of whole Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
#: One odd 64-bit value for each byte, from a fixed seed: hashes have to be equal in all processes.
BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and len(column) + 1 offsets; no text may be null."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def powers(count: int, base: U64 = BASE) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHashes:
    """64-bit hashes of any ranges of a byte array, equal for equal bytes wherever they stand."""

    INVERSE = U64(pow(int(BASE), -1, 1 << 64))

    def __init__(self, codes: np.ndarray):
        self.back = powers(len(codes) + 1, self.INVERSE)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(len(codes)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` codes, by joining runs of doubling length."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    out, done, run, length = None, 0, codes, 1
    while True:
        if size & length:
            part = run[done:done + len(codes) - size + 1]
            out = part.copy() if out is None else out * U64(pow(int(BASE), length, 1 << 64)) + part
            done += length
        if length * 2 > size:
            return mix(out)
        run = run[:-length] * U64(pow(int(BASE), length, 1 << 64)) + run[length:]
        length *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    length = 1
    while length * 2 <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[:len(values) - (width - length)], values[width - length:])
