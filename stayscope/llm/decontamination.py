"""Detect benchmark items in documents, so that a model is not evaluated on its training data.

A window of the same length as an item matches it if their SimHash fingerprints are within a Hamming
radius and the weighted Jaccard similarity of their word shingles reaches a threshold. Fingerprints
are looked up by multi-index hashing (Norouzi et al., 2012), which has no false negatives within the
radius. A text shorter than an item is compared as a single window, and an item shorter than a
shingle is treated as a single shingle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from stayscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_bits,
    from_bits,
    mix64,
    owners,
    concat_ranges,
    rolling_hashes,
    prefix_sums,
)
from stayscope.llm.frames import (
    SelfContainedModel,
    document_key,
    filter_by_keys,
    materialize_for_join,
)
from stayscope.llm.words import (
    Words,
    iter_passages,
    map_texts,
    pieces,
    iter_aligned_pieces,
)
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

INDEX_BYTES = 64 << 20
# The bit offset and width of each Hamming block of a fingerprint.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))

# The Bloom filter takes 32 MB, with 1 false positive per 10,000 shingles at 200,000 short items.
SCREEN_BITS = 28
_SCREEN_PROBES = 4
_FILTER_BITS = 22
_WINDOWS_AT_ONCE = 1 << 15
_SHINGLES_AT_ONCE = 1 << 19
_MATCH_FIELDS = (
    "item_id long, start_word long, end_word long, distance long, similarity double"
)


class Match(NamedTuple):
    """A window that matches a benchmark item; ``text`` is the row index of the source text."""

    text: int
    item_id: int
    start_word: int
    end_word: int
    distance: int
    similarity: float


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria. Case and punctuation are ignored, and shingles are weighted by byte length.

    Changing a word changes every shingle that contains it; with the defaults, a 15-word item still
    matches after one such change. The radius gives about 80% recall for windows at a similarity of
    0.6, and 99% at 0.8.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 17

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(f"not a usable definition of a match: {self}")

    def flips(self, width: int) -> np.ndarray:
        """Return the possible XOR masks for the closest block of two fingerprints in the radius."""
        return np.flatnonzero(
            np.bitwise_count(np.arange(1 << width)) <= self.radius // len(BLOCKS)
        )

    def surplus(self, weights: np.ndarray, is_known: np.ndarray) -> np.ndarray:
        """Return prefix sums that drop over a window only if its known weight is too low to match.

        The threshold is rounded down to whole thousandths, so the sums are exact integers and
        rounding never rejects a window.
        """
        return prefix_sums(
            weights * (1000 * is_known - int(1000 * self.min_similarity))
        )


def _word_counts(texts: pa.Array) -> np.ndarray:
    return np.concatenate([Words.segmented(chunk).counts for chunk in pieces(texts)])


def _group_by_match_config(
    counts: np.ndarray, config: MatchConfig
) -> Iterator[tuple[MatchConfig, np.ndarray]]:
    """Group items by shingle size; items too short for ``config`` require an exact match."""
    sizes = np.minimum(counts, config.shingle_words)
    for size in np.unique(sizes[sizes > 0]).tolist():
        group_config = (
            config if size == config.shingle_words else MatchConfig(size, 1.0, 0)
        )
        yield group_config, np.flatnonzero(sizes == size)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes and weights in text order, and the shingle count per text."""
    starts, counts = words.runs(size)
    byte_offsets = prefix_sums(words.lengths)
    weights = byte_offsets[starts + size] - byte_offsets[starts]
    return rolling_hashes(words.hashes(), size)[starts], weights, counts


def _fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the weighted SimHash of each shingle range from prefix sums of per-bit votes."""
    votes = prefix_sums((2 * to_bits(hashes).view(np.int8) - 1) * weights[:, None])
    return from_bits(votes[ends] > votes[starts]).view(np.int64)


def _hamming_block_keys(
    fingerprints: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield lookup keys for each block, packing the window size, block index and block bits."""
    for block, (offset, width) in enumerate(BLOCKS):
        yield (sizes * len(BLOCKS) + block) << 16 | fingerprints >> offset & (
            (1 << width) - 1
        )


class FingerprintIndex:
    """Indexes item fingerprints by Hamming block. Every item must have at least one shingle."""

    def __init__(
        self, item_ids: np.ndarray, texts: pa.Array, config: MatchConfig
    ) -> None:
        parts = []
        for chunk in pieces(texts):
            hashes, weights, sizes = _shingles(
                Words.segmented(chunk), config.shingle_words
            )
            bounds = prefix_sums(sizes)
            fingerprints = _fingerprints(hashes, weights, bounds[:-1], bounds[1:])
            parts.append((hashes, weights, sizes, fingerprints))
        self.matching, self.item_ids = config, item_ids
        self.hashes, self.weights, self.sizes, self.fingerprints = map(
            np.concatenate, zip(*parts)
        )
        self.firsts = prefix_sums(self.sizes)[:-1]
        self.window_sizes, size_idx = np.unique(self.sizes, return_inverse=True)
        item_weights = np.diff(prefix_sums(self.weights)[prefix_sums(self.sizes)])
        self.lightest = np.full(len(self.window_sizes), np.iinfo(np.int64).max)
        np.minimum.at(self.lightest, size_idx, item_weights)

        self.known = np.sort(self.hashes)
        self.maybe_known = np.zeros(1 << _FILTER_BITS, np.bool_)
        self.maybe_known[self.known >> (64 - _FILTER_BITS)] = True

        blocks = zip(_hamming_block_keys(self.fingerprints, self.sizes), BLOCKS)
        keys = np.hstack(
            [key[:, None] ^ config.flips(width) for key, (_, width) in blocks]
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.filed = (order // keys.shape[1]).astype(np.int32)

    def within_radius(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``window, item, distance`` for items of the requested size within the radius."""
        pairs = []
        for keys in _hamming_block_keys(fingerprints, sizes):
            starts = np.searchsorted(self.keys, keys)
            counts = np.searchsorted(self.keys, keys, "right") - starts
            windows = owners(counts)
            items = self.filed[concat_ranges(starts, counts)]
            diff_bits = (fingerprints[windows] ^ self.fingerprints[items]).view(
                np.uint64
            )
            candidates = np.stack([windows, items, np.bitwise_count(diff_bits)])
            pairs.append(candidates[:, candidates[2] <= self.matching.radius])
        pairs = np.hstack(pairs)
        _, unique_idx = np.unique(
            pairs[0] * len(self.sizes) + pairs[1], return_index=True
        )
        return tuple(pairs[:, unique_idx])

    def search(self, words: Words) -> Iterator[Match]:
        """Yield every matching window in ``words``, in left-to-right order for each item."""
        hashes, weights, counts = _shingles(words, self.matching.shingle_words)
        bounds = prefix_sums(counts)
        is_known = self._known(hashes)
        if not is_known.any():
            return
        surplus = self.matching.surplus(weights, is_known)
        batches = chain(
            self._windows(surplus, bounds), self._whole_texts(surplus, weights, bounds)
        )
        for starts, lengths, sizes in batches:
            offset, end = starts[0], (starts + lengths).max()
            rel_starts = starts - offset
            fingerprints = _fingerprints(
                hashes[offset:end],
                weights[offset:end],
                rel_starts,
                rel_starts + lengths,
            )
            windows, items, distances = self.within_radius(fingerprints, sizes)
            starts = starts[windows]
            lengths = lengths[windows]
            similarities = self._similarities(hashes, weights, starts, lengths, items)
            row = np.searchsorted(bounds, offset, "right") - 1
            for hit in np.flatnonzero(similarities >= self.matching.min_similarity):
                start_word = words.words_before + starts[hit] - bounds[row]
                end_word = start_word + lengths[hit] + self.matching.shingle_words - 1
                item_id = self.item_ids[items[hit]]
                yield Match(
                    row,
                    item_id,
                    start_word,
                    end_word,
                    distances[hit],
                    similarities[hit],
                )

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the shingles that occur in any item."""
        mask = self.maybe_known[hashes >> (64 - _FILTER_BITS)]
        queries = hashes[mask]
        mask[mask] = (
            self.known.take(np.searchsorted(self.known, queries), mode="clip")
            == queries
        )
        return mask

    def _windows(
        self, surplus: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield starts, lengths and item sizes of candidate windows, each batch from a single text.

        A window's similarity to any item is at most the fraction of its weight that occurs anywhere
        in the benchmark, so windows below the threshold can be pruned without losing matches.
        """
        suffix_max = np.maximum.accumulate(surplus[:0:-1])[::-1]
        candidates = np.flatnonzero(suffix_max >= np.minimum.accumulate(surplus[:-1]))
        breaks = np.diff(candidates + np.searchsorted(bounds, candidates, "right")) > 1
        run_bounds = np.concatenate(
            [[0], np.flatnonzero(breaks) + 1, [len(candidates)]]
        )
        for run_idx in np.flatnonzero(np.diff(run_bounds) >= self.window_sizes[0]):
            run = candidates[run_bounds[run_idx] : run_bounds[run_idx + 1]]
            sizes = self.window_sizes[self.window_sizes <= len(run)]
            num_batches = len(run) * len(sizes) // _WINDOWS_AT_ONCE + 1
            for starts in np.array_split(run, num_batches):
                start, size = np.nonzero(starts[:, None] + sizes <= run[-1] + 1)
                start, size = starts[start], sizes[size]
                viable = surplus[start + size] >= surplus[start]
                if viable.any():
                    yield start[viable], size[viable], size[viable]

    def _whole_texts(
        self, surplus: np.ndarray, weights: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Like ``_windows``, but yield each whole text once per longer item size it could match.

        Similarity is at most the text's weight divided by the item's, which prunes heavier items.
        """
        counts = np.diff(bounds)
        is_short = (counts > 0) & (counts < self.window_sizes[-1])
        for row in np.flatnonzero(is_short & (np.diff(surplus[bounds]) >= 0)):
            ceiling = weights[bounds[row] : bounds[row + 1]].sum() / self.lightest
            viable = (self.window_sizes > counts[row]) & (
                ceiling >= self.matching.min_similarity
            )
            if viable.any():
                sizes = self.window_sizes[viable]
                yield np.full_like(sizes, bounds[row]), np.full_like(
                    sizes, counts[row]
                ), sizes

    def _similarities(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of each window and item pair."""
        sizes, results = self.sizes[items], []
        for batch in np.array_split(
            np.arange(len(items)), sizes.sum() // _SHINGLES_AT_ONCE + 1
        ):
            text_idx = concat_ranges(starts[batch], lengths[batch])
            item_idx = concat_ranges(self.firsts[items[batch]], sizes[batch])
            pair_ids = np.concatenate([owners(lengths[batch]), owners(sizes[batch])])
            shingles = np.concatenate([hashes[text_idx], self.hashes[item_idx]])
            signed_weights = np.concatenate(
                [weights[text_idx], -self.weights[item_idx]]
            )
            _, first_idx, inverse = np.unique(
                shingles + pair_ids.view(np.uint64) * GOLDEN_GAMMA,
                return_index=True,
                return_inverse=True,
            )
            total = np.bincount(pair_ids, np.abs(signed_weights))
            abs_diff = np.bincount(
                pair_ids[first_idx], np.abs(np.bincount(inverse, signed_weights))
            )
            results.append((total - abs_diff) / (total + abs_diff))
        return np.concatenate(results)


class BenchmarkIndex:
    """Indexes items of any length, using one ``FingerprintIndex`` per shingle size."""

    def __init__(
        self, item_ids: np.ndarray, texts: pa.Array, config: MatchConfig
    ) -> None:
        counts = _word_counts(texts)
        self.longest = counts.max()
        self.indexes = [
            FingerprintIndex(item_ids[rows], texts.take(rows), group_config)
            for group_config, rows in _group_by_match_config(counts, config)
        ]

    def search(self, texts: pa.Array) -> list[Match]:
        """Return the most similar window per text and item in a chunk; ties keep the first."""
        best = {}
        for words in iter_passages(texts, Words.segmented, self.longest):
            for match in chain.from_iterable(
                index.search(words) for index in self.indexes
            ):
                key = (match.text, match.item_id)
                if key not in best or match.similarity > best[key].similarity:
                    best[key] = match
        return list(best.values())


class BenchmarkBloomFilter:
    """A fixed-size Bloom filter over the shingles of a benchmark of any size.

    It prunes texts in which no window has enough benchmark shingles to match an item. False
    positives increase as the filter fills up, but a text that contains an item is never pruned.
    """

    def __init__(self, shards: Iterable[pa.Array], config: MatchConfig) -> None:
        self.bits = np.zeros(1 << (SCREEN_BITS - 3), np.uint8)
        self.longest, self.fewest_shingles = 0, {}
        for chunk in chain.from_iterable(map(pieces, shards)):
            counts = _word_counts(chunk)
            self.longest = max(self.longest, counts.max())
            for group_config, rows in _group_by_match_config(counts, config):
                hashes, _, sizes = _shingles(
                    Words.segmented(chunk.take(rows)), group_config.shingle_words
                )
                min_shingles = self.fewest_shingles.get(group_config, sizes[0])
                self.fewest_shingles[group_config] = sizes.min(initial=min_shingles)
                for _ in range(_SCREEN_PROBES):
                    hashes = mix64(hashes + GOLDEN_GAMMA)
                    np.bitwise_or.at(self.bits, *self._places(hashes))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask of each hash in the filter."""
        return (hashes >> 3) % len(self.bits), (1 << (hashes & 7)).astype(np.uint8)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the shingles that may occur in an item."""
        mask = np.ones(len(hashes), np.bool_)
        for _ in range(_SCREEN_PROBES):
            hashes = mix64(hashes + GOLDEN_GAMMA)
            byte_idx, bit_mask = self._places(hashes)
            is_set = self.bits[byte_idx] & bit_mask != 0
            mask[mask], hashes = is_set, hashes[is_set]
        return mask

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return a mask of the texts in a chunk that may contain an item."""
        is_candidate = np.zeros(len(texts), np.bool_)
        for words in iter_passages(texts, Words.segmented, self.longest):
            for config, min_shingles in self.fewest_shingles.items():
                hashes, weights, counts = _shingles(words, config.shingle_words)
                is_known = self._known(hashes)
                surplus = config.surplus(weights, is_known)
                bounds = prefix_sums(counts)
                for row in np.unique(owners(counts)[is_known]):
                    row_surplus = surplus[bounds[row] : bounds[row + 1] + 1]
                    min_window = min(min_shingles, counts[row])
                    prefix_min = np.minimum.accumulate(row_surplus)[:-min_window]
                    is_candidate[row] |= (row_surplus[min_window:] >= prefix_min).any()
        return pa.array(is_candidate)


def _parts(items: DataFrame, count: int) -> Iterator[pa.Table]:
    """Hash-partition items into ``count`` shards and collect the non-empty ones one at a time."""
    for shard_id in range(count):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(count)) == shard_id
        ).toArrow()
        if len(shard):
            yield shard


def _prefilter_texts(
    texts: DataFrame, shards: Iterable[pa.Table], config: MatchConfig
) -> DataFrame:
    """Scan the corpus once and materialize the texts that may contain an item from any shard."""
    bloom = BenchmarkBloomFilter(
        (shard["text"].combine_chunks() for shard in shards), config
    )
    bloom_bc = texts.sparkSession.sparkContext.broadcast(SelfContainedModel(bloom))
    is_candidate = map_texts(
        lambda chunk: bloom_bc.value.suspects(chunk), "boolean", col("text")
    )
    candidates = materialize(texts.filter(is_candidate))
    bloom_bc.unpersist()
    return candidates


def _match_schema(texts: DataFrame) -> str:
    return f"id {dict(texts.dtypes)['id']}, {_MATCH_FIELDS}"


def _find_matches(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    """Scan the texts once for the given items and materialize the matches."""
    index = BenchmarkIndex(
        items["item_id"].to_numpy(), items["text"].combine_chunks(), config
    )
    index_bc = texts.sparkSession.sparkContext.broadcast(SelfContainedModel(index))
    column_names = ["id", *(field.split()[0] for field in _MATCH_FIELDS.split(","))]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids in iter_aligned_pieces(batch["text"], batch["id"]):
                if hits := index_bc.value.search(chunk):
                    rows, *columns = map(np.array, zip(*hits))
                    yield pa.record_batch([ids.take(rows), *columns], column_names)

    matches = materialize(texts.mapInArrow(search_partition, _match_schema(texts)))
    index_bc.unpersist()
    return matches


def _matches(texts: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Find benchmark matches in a DataFrame with two columns: an ID of any type and a text."""
    texts = texts.toDF("id", "text").selectExpr(
        "id", "make_valid_utf8(string(text)) AS text"
    )
    items = benchmark.selectExpr(
        "bigint(item_id)", "make_valid_utf8(string(text)) AS text"
    )
    items = items.toDF("item_id", "text").dropna().distinct()
    # Estimate the index size: 12 bytes per entry, plus 24 per shingle (at least 2 bytes of text).
    entries_per_item = sum(len(config.flips(width)) for _, width in BLOCKS)
    index_bytes = (
        items.agg(
            F.sum(12 * (octet_length("text").cast("long") + entries_per_item))
        ).first()[0]
        or 0
    )
    num_shards = math.ceil(index_bytes / INDEX_BYTES)
    if num_shards > 1:
        items = materialize(items)
        texts = _prefilter_texts(texts, _parts(items, num_shards), config)

    matches = texts.sparkSession.createDataFrame([], _match_schema(texts)).limit(0)
    for shard in _parts(items, num_shards):
        matches = matches.union(_find_matches(texts, shard, config))
    return matches


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) that it contains.

    Each row describes the most similar window (the first on ties): ``start_word``, ``end_word``,
    Hamming ``distance`` and ``similarity``. In scripts without spaces a character counts as a word.
    Exact matches are always found, however short, so exclude trivial answers like "yes".

    Texts and items with no words, and items with a null ID, never match, and an empty input returns
    no rows. Items are deduplicated, duplicate documents each produce their own rows, and other
    columns are ignored. A long text is searched in overlapping passages, using twice its size in
    memory.

    Texts are not shuffled: the benchmark's index size is estimated and it is broadcast in shards of
    about ``INDEX_BYTES``. The corpus is scanned once regardless of the shard count, because with
    multiple shards only the texts that pass a ``BenchmarkBloomFilter`` are searched.
    """
    texts = documents.select(documents[id_col].cast("long"), documents[text_col])
    return _matches(texts, benchmark, config).withColumnRenamed("id", id_col)


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best ``item_id`` and ``similarity`` per row.

    Ties are broken by the smallest item ID, and clean rows have a null item and similarity. Each
    row is evaluated on its own text, even if its ID is null or duplicated.
    """
    key = document_key(documents[id_col], documents[text_col])
    matches = _matches(documents.select(key, documents[text_col]), benchmark, config)
    by_document = matches.groupBy("id").agg(
        count_distinct("item_id").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    doc_keys = documents.select(key.alias("id"), documents[id_col].alias("given_id"))
    return doc_keys.join(
        materialize_for_join(by_document, lit(96)), "id", "left"
    ).select(
        col("given_id").alias(id_col),
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        "similarity",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows whose text contains a ``benchmark`` item, preserving all columns.

    Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    key = document_key(documents[id_col], documents[text_col])
    matches = _matches(documents.select(key, documents[text_col]), benchmark, config)
    return filter_by_keys(documents, key, matches.select("id").distinct(), listed=False)
