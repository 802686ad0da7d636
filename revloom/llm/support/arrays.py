"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus list offsets."""

import numpy as np
import pyarrow as pa

# Odd multipliers: two bases for polynomial hashes, and the two constants of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class RollingHash:
    """Rabin-Karp hash modulo 2**64 that hashes any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = HASH_BASE):
        self.powers = _powers(base, len(symbols) + 1)
        self._inverse_powers = _powers(pow(base, -1, 2**64), len(symbols) + 1)
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.powers[:-1], out=self._prefixes[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverse_powers[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort `keys`. Much faster than `argsort` when a key and its index pack into 64 bits."""
    index_bits = len(keys).bit_length()
    if (
        keys.min(initial=0) < 0
        or int(keys.max(initial=0)).bit_length() + index_bits > 64
    ):
        return np.argsort(keys)
    packed = keys.astype(np.uint64)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64(2**index_bits - 1)
    return packed.view(np.int64)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the index of each input key among them."""
    order = fast_argsort(keys)
    codes = np.empty(len(keys), np.int64)
    starts, lengths = find_runs(keys[order])
    codes[order] = parent_indices(lengths)
    return keys[order[starts]], codes


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values (scalars or rows) for each key."""
    order = fast_argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == targets, positions, -1)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list array, treating null lists as empty."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )
