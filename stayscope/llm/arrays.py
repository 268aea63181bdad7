"""NumPy helpers for the hashes and ragged arrays that tasks work on."""

import numpy as np
import pyarrow as pa

from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all the others."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes, built by doubling the run's length."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... n integers; of list lengths, these are the lists' bounds."""
    totals = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from ``starts[i]``, for each ``i`` in turn."""
    bounds = prefix_sums(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def owners(counts: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(prefix_sums(counts).astype(np.int32), values)


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per hash, lowest bit first."""
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of ``as_bits``."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)
