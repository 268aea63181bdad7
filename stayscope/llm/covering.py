"""A covering code over 64-bit words that provides join keys for Hamming-distance joins.

A word is split into three blocks, each covered by the perfect binary Golay code: every 23-bit block
lies within 3 bits of exactly one of 4,096 codewords. An anchor is one codeword per block, giving
2 ** 36 anchors, and a word's home anchor is the one that covers it. If two words differ in at most
``d`` bits, the home anchor of either lies within the covering radius of the other, plus ``d`` bits
in total across the blocks. See Afrati et al., "Fuzzy Joins Using MapReduce" (2012).
"""

from itertools import combinations

import numpy as np

from stayscope.llm.arrays import owners, concat_ranges, prefix_sums
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The [23, 12] Golay code, with generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
CODE_LENGTH = 23
CHECK_BITS = 11
COVERING_RADIUS = 3

# The bit offset and width of each block; blocks are zero-padded to the code length.
BLOCKS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4


def _syndromes(blocks: np.ndarray) -> np.ndarray:
    """Return each block modulo the generator; blocks with equal syndromes differ by a codeword."""
    for bit in range(CODE_LENGTH - 1, CHECK_BITS - 1, -1):
        blocks = blocks ^ (blocks >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return blocks


class AnchorEnumerator:
    """Enumerates the anchors within the covering radius plus ``distance`` of a word.

    A word has 1 such anchor at distance 0, about 14 at 1, about 120 at 2 and about 770 at 3.
    """

    def __init__(self, distance: int) -> None:
        if not 0 <= distance <= MAX_DISTANCE:
            raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
        bits = [1 << bit for bit in range(CODE_LENGTH)]
        weights = range(COVERING_RADIUS + distance + 1)
        masks = np.array(
            [sum(combo) for weight in weights for combo in combinations(bits, weight)]
        )
        self._distance = distance
        # Group the XOR masks by syndrome. The stable sort keeps each group in Hamming weight order.
        self._flips = masks[np.argsort(_syndromes(masks), kind="stable")]
        self._excess = np.maximum(
            np.bitwise_count(self._flips).astype(int) - COVERING_RADIUS, 0
        )
        counts = np.zeros((1 << CHECK_BITS, distance + 1), np.int64)
        np.add.at(counts, (_syndromes(self._flips), self._excess), 1)
        self._affordable = counts.cumsum(axis=1)
        self._first = prefix_sums(self._affordable[:, -1])

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``words`` and the anchor ID for every anchor in range of a word."""
        rows = np.arange(len(words))
        anchors = np.zeros(len(words), np.int64)
        budget = np.full(len(words), self._distance)
        for offset, width in BLOCKS:
            blocks = words >> offset & ((1 << width) - 1)
            syndromes = _syndromes(blocks)[rows]
            counts = self._affordable[syndromes, budget]
            prefix_idx = owners(counts)
            mask_idx = concat_ranges(self._first[syndromes], counts)
            rows = rows[prefix_idx]
            budget = budget[prefix_idx] - self._excess[mask_idx]
            codewords = blocks[rows] ^ self._flips[mask_idx]
            anchors = (
                anchors[prefix_idx] << (CODE_LENGTH - CHECK_BITS)
                | codewords >> CHECK_BITS
            )
        return rows, anchors
