"""Elias-Fano coding of a non-decreasing sequence, with a sampled select index for random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of all values are packed contiguously.
The high bits are unary-coded: value ``i`` sets bit ``high + i`` of a bit vector, so they can be recovered from the
position of the ``i``-th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Store the position of every 256th set bit, at a cost of 0.25 bits per value.
SAMPLE_STEP = 256

# Header fields: value count, low bits per value, and byte length of the unary-coded high bits.
_HEADER = "<QBQ"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of unsigned 64-bit values."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted ``values``, which may be empty or contain duplicates."""
        values = np.asarray(values, "<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order.")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(count, 1)).bit_length() - 1)
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )[:, :low_bits]
        set_bit_positions = (values >> np.uint64(low_bits)).astype(
            np.int64
        ) + np.arange(count)
        high = np.zeros((max_value >> low_bits) + count, np.uint8)
        high[set_bit_positions] = 1
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(
            count, low_bits, *packed, set_bit_positions[::SAMPLE_STEP].astype("<i8")
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, self.low_bits, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence written by :meth:`to_bytes`."""
        count, low_bits, high_bytes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        low = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        return cls(
            count,
            low_bits,
            low,
            high,
            np.frombuffer(stream.read(8 * -(-count // SAMPLE_STEP)), "<i8"),
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, position: int) -> int:
        return int(self.select(position, position + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions ``[start, stop)``, reading only the bits between the enclosing samples."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(
                f"Positions {start} to {stop} do not lie among {self.count} values."
            )
        high = self._set_bits(start, stop) - np.arange(start, stop)
        low = np.zeros((stop - start, 64), np.uint8)
        unpacked_low = _unpack_bits(
            self.low, start * self.low_bits, stop * self.low_bits
        )
        low[:, : self.low_bits] = unpacked_low.reshape(stop - start, self.low_bits)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | np.packbits(
            low, bitorder="little"
        ).view("<u8")

    def _set_bits(self, start: int, stop: int) -> np.ndarray:
        sample_idx, skip = divmod(start, SAMPLE_STEP)
        next_samples = self.samples[-(-stop // SAMPLE_STEP) :]
        first = int(self.samples[sample_idx])
        last = int(next_samples[0]) if len(next_samples) else 8 * len(self.high)
        return (
            first
            + np.flatnonzero(_unpack_bits(self.high, first, last))[
                skip : skip + stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
