"""Compressed integer sequences that support vectorised lookups without full decompression."""

import numpy as np

_HEADER_BYTES = 16


def _prepend_header(first: int, second: int, *parts: bytes) -> bytes:
    return b"".join([np.array([first, second], "<i8").tobytes(), *parts])


def _parse_header(data: np.ndarray) -> list[int]:
    return np.frombuffer(data[:_HEADER_BYTES], "<i8").tolist()


class PackedIntegers:
    """Frame-of-reference encoded integers: offsets from the minimum, bit-packed to the width of the largest offset."""

    def __init__(self, data: np.ndarray):
        self._smallest, self._width = _parse_header(data)
        self._octets = np.ndarray(
            len(data) - _HEADER_BYTES - 7, "<i8", data, _HEADER_BYTES, (1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<i8")
        bit_width = int(offsets.max(initial=0)).bit_length()
        if bit_width > 56:
            raise ValueError("values must lie within 2**56 of each other")
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=bit_width,
            bitorder="little",
        )
        # The padding lets a lookup read eight bytes at any position.
        return _prepend_header(
            min_value,
            bit_width,
            np.packbits(bits, bitorder="little").tobytes(),
            bytes(8),
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * np.int64(self._width)
        return (
            self._octets[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        ) + self._smallest


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary coded: a one for each value, and a zero after
    each bucket of equal high bits. The constructor indexes those ones and zeros; the low bits are read on demand.
    """

    def __init__(self, data: np.ndarray):
        self._low_bits, unary_bytes = _parse_header(data)
        self._lows = PackedIntegers(data[_HEADER_BYTES + unary_bytes :])
        unary = np.unpackbits(
            data[_HEADER_BYTES : _HEADER_BYTES + unary_bytes], bitorder="little"
        ).view(bool)
        ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        self._highs = (ones - np.arange(len(ones))).astype(np.int32)
        self._bucket_starts = np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [len(ones)]]
        ).astype(np.int32)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        unary = np.zeros(len(values) + (max_value >> low_bits) + 1, bool)
        unary[(values >> low_bits) + np.arange(len(values))] = True
        packed = np.packbits(unary, bitorder="little").tobytes()
        return _prepend_header(
            low_bits,
            len(packed),
            packed,
            PackedIntegers.encode(values & (1 << low_bits) - 1),
        )

    def __len__(self) -> int:
        return len(self._highs)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = self._highs[positions].astype(np.int64)
        return (
            highs << self._low_bits | self._lows[positions] if self._low_bits else highs
        )

    def successor(
        self,
        targets: np.ndarray,
        first: np.ndarray | int = 0,
        last: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the index of the first value >= each target (the length if none), clipped to [`first`, `last`]."""
        buckets = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        positions = np.clip(self._bucket_starts[buckets].astype(np.int64), first, last)
        sizes = np.clip(self._bucket_starts[buckets + 1], first, last) - positions
        pending = np.flatnonzero(sizes > 0)
        start = positions[pending]
        size = sizes[pending]
        target_lows = targets[pending] & (1 << self._low_bits) - 1
        while len(pending):
            half = size >> 1
            is_below = self._lows[start + half] < target_lows
            start += is_below * (half + 1)
            size = (size - is_below) >> 1
            if not size.all():
                positions[pending], active = start, np.flatnonzero(size > 0)
                pending = pending[active]
                start = start[active]
                size = size[active]
                target_lows = target_lows[active]
        return positions
