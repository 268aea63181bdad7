"""Spark SQL expressions for bounded edit distance and its blocking keys."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bitwise_not,
    call_function,
    concat,
    element_at,
    get,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

MAX_EDITS = 30
SIGNATURE_BITS_PER_EDIT = 4


@dataclass(frozen=True)
class EditThreshold:
    """Allows one edit per ``chars_per_edit`` characters of the longer text, up to ``max_edits``."""

    max_edits: int
    chars_per_edit: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_EDITS or self.chars_per_edit < 2:
            raise ValueError(
                f"allow 0 to {MAX_EDITS} edits, at 2 or more characters for each"
            )

    def as_longer(self, length: Column) -> Column:
        """Return the edit limit for a pair whose longer text has this length."""
        return least(lit(self.max_edits), (length / self.chars_per_edit).cast("int"))

    def as_shorter(self, length: Column) -> Column:
        """Return the highest edit limit for a matching pair whose shorter text has this length."""
        return least(
            lit(self.max_edits), (length / (self.chars_per_edit - 1)).cast("int")
        )

    def shortest(self, edits: int) -> int:
        """Return the minimum length at which ``as_shorter`` can reach ``edits``."""
        return edits * (self.chars_per_edit - 1)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def segment_keys(text: Column, length: Column, threshold: EditThreshold) -> Column:
    """Return a text's ``max_edits + 1`` segment index keys, followed by its probe keys.

    For two texts within the threshold, one segment of the shorter is unedited and appears in the
    longer at a nearby offset, so the index keys of one overlap the keys of the other. A key hashes
    the indexed length, the segment index and its characters, and is null when the text is too short
    to need it. Probes use the multi-match-aware selection of Li et al., "Pass-Join" (2011).
    """

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        indexed_len = greatest(length - length_diff, lit(0)).cast("double")
        num_segments = threshold.as_shorter(indexed_len) + 1
        start, end = (
            (indexed_len * i / num_segments).cast("int") for i in (segment, segment + 1)
        )
        min_edits = max(1, length_diff, segment + abs(shift - length_diff))
        hashed = xxhash64(
            indexed_len, lit(segment), text.substr(start + shift + 1, end - start)
        )
        # Spark does not share subexpressions across conditional branches, so hash outside ``when``.
        return hashed.bitwiseXOR(when(indexed_len >= threshold.shortest(min_edits), 0))

    edit_range = range(threshold.max_edits + 1)
    index_specs = [(0, segment, 0) for segment in edit_range]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in edit_range
        for segment in edit_range
        for shift in range(-segment, segment + 1)
        if segment + abs(shift - length_diff) <= threshold.max_edits
        and (length_diff or shift)
    ]
    return array(*(build_key(*spec) for spec in index_specs + probe_specs))


def keys_at_cuts(
    text: Column, length: Column, bounds: Column, threshold: EditThreshold
) -> Column:
    """Like ``segment_keys``, but for one indexed length with explicit segment ``bounds``.

    The last bound is that length. Each ``key`` has an ``in_place`` flag that is true if its segment
    is unshifted.
    """
    indexed_len, keys = element_at(bounds, -1), []
    for segment in range(threshold.max_edits + 1):
        start, end = bounds[segment], bounds[segment + 1]
        for shift in range(-segment, segment + 1):
            reachable = segment + F.abs(
                length - indexed_len - shift
            ) <= threshold.as_shorter(indexed_len)
            in_bounds = (start + shift >= 0) & (end + shift <= length)
            hashed = xxhash64(lit(segment), text.substr(start + shift + 1, end - start))
            key = struct(hashed.alias("key"), lit(shift == 0).alias("in_place"))
            keys.append(when(reachable & in_bounds, key))
    return array_compact(array(*keys))


def signature(text: Column) -> Column:
    """Return a 64-bit parity signature in which each character bigram toggles one bit.

    An edit removes at most two bigrams and adds at most two, so a large Hamming distance between
    signatures rules out a match.
    """

    def xor_bigram_bits(chars: Column) -> Column:
        def hash_to_bit(char: Column, index: Column) -> Column:
            bigram_hash = F.hash(char, get(chars, index + 1))
            return call_function("shiftleft", lit(1).cast("long"), bigram_hash)

        bits = transform(chars, hash_to_bit)
        return aggregate(
            bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
        )

    return _let(split(text, ""), xor_bigram_bits)


def alphabet_keys(text: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two texts within ``max_edits`` share at least one.

    The alphabet is partitioned into ``2 * max_edits + 1`` buckets, and each key hashes the text's
    subsequence in one bucket. An edit affects at most two buckets regardless of its position, so at
    least one bucket is identical in both texts.
    """
    num_buckets = 2 * max_edits + 1
    return _let(
        transform(split(text, ""), F.ascii),
        lambda codes: transform(
            sequence(lit(0), lit(num_buckets - 1)),
            lambda bucket: xxhash64(
                bucket, F.filter(codes, lambda c: c % num_buckets == bucket)
            ),
        ),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in characters of the longest common prefix, using binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(acc: Column, step: Column) -> Column:
            is_equal = left.substr(acc + 1, step) == right.substr(acc + 1, step)
            return when((step <= min_length - acc) & is_equal, acc + step).otherwise(
                acc
            )

        return aggregate(
            lit([1 << bit for bit in range(30, -1, -1)]), lit(0), extend_prefix
        )

    return _let(least(F.length(left), F.length(right)), binary_search)


def _banded_edit_distance(
    row_chars: Column, col_chars: Column, max_edits: int
) -> Column:
    """Run Myers' bit-vector algorithm on two character arrays, using Hyyrö's diagonal band (2003).

    Bit ``k`` of each bit vector represents the cell ``k - max_edits`` rows below the main diagonal.
    ``rises`` and ``falls`` (VP and VN) mark cells that are one more or one less than the cell above.
    ``distance`` tracks the diagonal that ends in the last cell, along which it never decreases.
    """
    width = 2 * max_edits + 1
    band_mask, upper_mask = (
        lit((1 << bits) - 1).cast("long") for bits in (width, max_edits)
    )
    length_diff = size(row_chars) - size(col_chars)

    def make_state(column: Column, vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"column": column, "rises": vp, "falls": vn, "distance": distance}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def advance_column(state: Column, char: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def compute_diagonal_zeros(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return _bitwise_or_all(carry, match_mask, vn).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(bitwise_not(d0_shifted.bitwiseOR(hp)))
            distance = state["distance"] + 1 - getbit(d0, length_diff + max_edits)
            return make_state(
                state["column"] + 1,
                next_vp.bitwiseAND(band_mask),
                d0_shifted.bitwiseAND(hp),
                distance,
            )

        top_row = state["column"] - max_edits
        match_bits = (
            when(get(row_chars, top_row + bit) == char, 1 << bit).otherwise(0)
            for bit in range(width)
        )
        next_state = _let(
            _let(_bitwise_or_all(*match_bits).cast("long"), compute_diagonal_zeros),
            compute_next_state,
        )
        return when(state["distance"] <= max_edits, next_state).otherwise(state)

    initial_state = make_state(
        lit(0), band_mask - upper_mask, upper_mask, F.abs(length_diff)
    )
    return aggregate(col_chars, initial_state, advance_column)["distance"]


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")

    def compare_suffixes(prefix_len: Column) -> Column:
        # Replace the common prefix with one placeholder character so that neither suffix is empty.
        suffixes = [
            split(concat(lit(" "), substr(text, prefix_len + 1)), "")
            for text in (left, right)
        ]
        return _let(
            array(*suffixes),
            lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits),
        )

    return least(
        _let(_common_prefix_length(left, right), compare_suffixes), lit(max_edits + 1)
    )
