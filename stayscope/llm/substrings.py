"""Substring deduplication across documents, with a count-min sketch as a prefilter.

A sketch is only useful while it has more counters than the corpus has windows, so it is too large
to broadcast. Documents are partitioned into size-bounded blocks, which use a ``MergeTree`` twice:

1. Each block counts its windows in a local count-min sketch. The sketches are summed, and each
   block is told which of its counters exceed one. Counters only overestimate, so there are no
   false negatives.
2. Each block sends only the windows with an estimated count above one, as 128-bit digests with
   their minimum id. These are grouped by digest, and the block is told which of them occur
   elsewhere with a smaller id.

In both rounds a block deduplicates its windows locally before sending them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from stayscope.functions.sql import named_columns
from stayscope.llm.arrays import GOLDEN_GAMMA, mix64, rolling_hashes, prefix_sums
from stayscope.llm.frames import LAST_ID
from stayscope.llm.merge_tree import (
    MESSAGES,
    MergeTree,
    decode_response_masks,
    from_bitmap,
    to_bitmap,
)
from stayscope.llm.words import Words, pieces
from stayscope.operators.joins import join_lookup
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
# Number of sketch rows, and counters per row for each byte of the corpus. On ordinary prose these
# values give a false positive rate below 1% for windows that occur only once.
SKETCH_DEPTH = 2
COUNTERS_PER_BYTE = 2

_ROW_BYTES = 64
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class Sketch:
    """Sparse count-min sketch with ``width`` counters per shard; only non-zero ones are stored.

    Counters saturate at two, so each is represented by its index and a ``full`` flag.
    """

    width: int
    cells: np.ndarray
    full: np.ndarray

    @classmethod
    def counting(cls, hashes: np.ndarray, num_shards: int, row_width: int) -> "Sketch":
        """Build an unmerged sketch with one increment per row and hash. Rows are interleaved."""
        rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
        columns = mix64(hashes + rows * GOLDEN_GAMMA) % (num_shards * row_width)
        cells = (columns * SKETCH_DEPTH + rows).ravel().view(np.int64)
        return cls(SKETCH_DEPTH * row_width, cells, np.zeros(len(cells), np.bool_))

    def __len__(self) -> int:
        return len(self.cells)

    def merge(self) -> tuple["Sketch", np.ndarray, np.ndarray]:
        """Sum the counters and flag those whose total exceeds one."""
        cells, inverse, counts = np.unique(
            self.cells, return_inverse=True, return_counts=True
        )
        saturated = counts > 1
        saturated[inverse[self.full]] = True
        return Sketch(self.width, cells, saturated), inverse, saturated[inverse]

    def shards(self, num_shards: int) -> np.ndarray:
        return self.cells // self.width

    def pack(self, start: int, end: int) -> bytes:
        """Delta-encode counter indices with their ``full`` bit, at the smallest fixed byte width."""
        cells = self.cells[start:end]
        codes = (np.diff(cells, prepend=cells[0]) << 1 | self.full[start:end]).astype(
            "<i8"
        )
        byte_width = max(math.ceil(int(codes.max()).bit_length() / 8), 1)
        header = np.array([self.width, cells[0], byte_width], "<i8")
        return (
            header.tobytes()
            + codes.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
        )

    @classmethod
    def unpack(cls, payloads: list[bytes]) -> "Sketch":
        cells, saturated = [], []
        for payload in payloads:
            width, first_cell, byte_width = header = np.frombuffer(payload, "<i8", 3)
            planes = np.frombuffer(payload, np.uint8, offset=header.nbytes).reshape(
                byte_width, -1
            )
            codes = sum(
                plane.astype(np.int64) << 8 * byte for byte, plane in enumerate(planes)
            )
            cells.append(first_cell + np.cumsum(codes >> 1))
            saturated.append(planes[0] & 1 == 1)
        return cls(width, np.concatenate(cells), np.concatenate(saturated))


@dataclass(frozen=True)
class FirstSeen:
    """Windows stored as ``rows`` of (digest high half, digest low half, minimum known id)."""

    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def merge(self) -> tuple["FirstSeen", np.ndarray, np.ndarray]:
        """Group rows by digest and flag those whose id exceeds the group's minimum."""
        high, low, ids = self.rows.T
        order = np.argsort(high)
        if ((np.diff(high[order]) == 0) & (np.diff(low[order]) != 0)).any():
            order = np.lexsort((low, high))
        is_group_start = np.ones(len(order), np.bool_)
        is_group_start[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(is_group_start) - 1
        merged = self.rows[order[is_group_start]]
        merged[:, 2] = np.minimum.reduceat(ids[order], np.flatnonzero(is_group_start))
        return FirstSeen(merged), inverse, ids > merged[inverse, 2]

    def shards(self, num_shards: int) -> np.ndarray:
        return ((self.rows[:, 0] >> 32) + (1 << 31)) * num_shards >> 32

    def pack(self, start: int, end: int) -> bytes:
        return self.rows[start:end].T.tobytes()

    @classmethod
    def unpack(cls, payloads: list[bytes]) -> "FirstSeen":
        return cls(
            np.hstack(
                [
                    np.frombuffer(payload, np.int64).reshape(3, -1)
                    for payload in payloads
                ]
            ).T
        )


@dataclass(frozen=True)
class _BlockSteps:
    """Per-block processing steps. Each sorts its rows first, so task retries are deterministic."""

    window_words: int
    tree: MergeTree
    row_width: int

    @staticmethod
    def _sorted(block: pa.Table) -> tuple[pa.Table, int]:
        sort_keys = [("id", "ascending"), ("text", "ascending")]
        return block.sort_by(sort_keys), block["block"][0].as_py()

    def _windows(self, block: pa.Table, seeds: range) -> list[np.ndarray]:
        """Return the window count per text, followed by one array of window hashes per seed."""
        parts = []
        for words in map(Words.verbatim, pieces(block["text"].combine_chunks())):
            starts, counts = words.runs(self.window_words)
            hashes = (
                rolling_hashes(words.hashes(seed), self.window_words)[starts]
                for seed in seeds
            )
            parts.append((counts, *hashes))
        return [np.concatenate(columns) for columns in zip(*parts)]

    def _increments(self, hashes: np.ndarray) -> Sketch:
        return Sketch.counting(hashes, self.tree.nodes, self.row_width)

    @staticmethod
    def _first_seen(
        block: pa.Table, windows: list[np.ndarray], selection: np.ndarray
    ) -> FirstSeen:
        counts, high, low = windows
        ids = np.repeat(block["id"].fill_null(LAST_ID).to_numpy(), counts)
        return FirstSeen(
            np.stack(
                [column[selection].view(np.int64) for column in (high, low, ids)]
            ).T
        )

    def sketch(self, block: pa.Table) -> pa.Table:
        block, block_id = self._sorted(block)
        _, hashes = self._windows(block, range(1))
        return self.tree.send(self._increments(hashes).merge()[0], block_id)

    def nominate(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block, block_id = self._sorted(block)
        windows = self._windows(block, range(2))
        _, inverse, _ = self._increments(windows[1]).merge()
        is_candidate = (
            decode_response_masks(responses)[inverse]
            .reshape(SKETCH_DEPTH, -1)
            .all(axis=0)
        )
        merged, _, _ = self._first_seen(block, windows, is_candidate).merge()
        return self.tree.send(merged, block_id, note=to_bitmap(is_candidate))

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block, _ = self._sorted(block)
        windows = self._windows(block, range(2))
        offsets = prefix_sums(windows[0])
        bitmap = b"".join(responses["note"].to_pylist())
        candidates = np.flatnonzero(from_bitmap(bitmap, 8 * len(bitmap)))
        _, inverse, is_local_duplicate = self._first_seen(
            block, windows, candidates
        ).merge()
        duplicates = candidates[
            is_local_duplicate | decode_response_masks(responses)[inverse]
        ]
        starts_by_row = map(
            np.subtract,
            np.split(duplicates, np.searchsorted(duplicates, offsets[1:-1])),
            offsets,
        )
        texts = block["text"].fill_null("").cast(pa.binary()).to_pylist()
        word_counts, spans, kept_texts = zip(
            *map(self._without_windows, texts, starts_by_row)
        )
        columns = [
            block["id"],
            pa.array(word_counts),
            pa.array(spans, _SPANS),
            pa.array(kept_texts),
        ]
        return pa.table(columns, ["id", "n_words", "removed_spans", "kept"])

    def _without_windows(
        self, text: bytes, window_starts: np.ndarray
    ) -> tuple[int, list, bytes]:
        """Return the word count, the merged spans of the given windows, and the remaining text."""
        words = text.split()
        has_gap = np.diff(window_starts) > self.window_words
        starts = np.concatenate(
            [window_starts[:1], window_starts[1:][has_gap]]
        ).tolist()
        ends = (
            np.concatenate([window_starts[:-1][has_gap], window_starts[-1:]])
            + self.window_words
        ).tolist()
        segments = (
            words[start:end] for start, end in zip([0, *ends], [*starts, len(words)])
        )
        return (
            len(words),
            list(zip(starts, ends)),
            b" ".join(b" ".join(segment) for segment in segments if segment),
        )


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, MergeTree]:
    """Assign rows to blocks of about ``block_bytes`` and build a tree with one node per block.

    Rows are hash-partitioned by content, so task retries are deterministic. Identical rows that
    would overflow a block on their own share one key, so they are salted and materialized first.
    """
    keyed_df = texts.withColumn("key", xxhash64("id", "text"))
    key_sizes_df = keyed_df.groupBy("key").agg(
        *named_columns(
            copies="count(*)",
            size=f"sum({_ROW_BYTES} + coalesce(octet_length(text), 0))",
        )
    )
    is_hot_key = (col("copies") > 1) & (col("size") > block_bytes)
    total_bytes, has_hot_keys = key_sizes_df.agg(
        F.sum("size"), bool_or(is_hot_key)
    ).first()
    if has_hot_keys:
        flagged_df = join_lookup(
            keyed_df, materialize(key_sizes_df.filter(is_hot_key)), ["key"], "copies"
        )
        salted_df = flagged_df.filter("copies IS NOT NULL").select(
            "id", "text", xxhash64(monotonically_increasing_id()).alias("key")
        )
        keyed_df = (
            flagged_df.filter("copies IS NULL")
            .select(keyed_df.columns)
            .union(materialize(salted_df))
        )
    tree = MergeTree.over(math.ceil((total_bytes or 0) / block_bytes))
    return (
        keyed_df.select(
            "id", "text", *named_columns(block=f"int(pmod(key, {tree.nodes}))")
        ),
        tree,
    )


def remove_repeated_substrings(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every ``window_words``-word window that also occurs in a document with a smaller id.

    Returns one row per input row with its id, ``n_words``, ``n_removed``, ``removed_spans`` (word
    offsets, end exclusive) and ``kept_text`` (the remaining words joined by single spaces). Words
    are split on ASCII whitespace and compared verbatim. Windows are matched against the original
    input, before any removal.

    Null texts have no words. Duplicates within a document, or between rows with the same id, are
    kept. Null ids sort last. Other columns are ignored, and empty input gives empty output. A task
    needs memory of about 30 times ``block_bytes`` or 30 times its longest text, whichever is
    larger; ``block_bytes`` does not affect the result.
    """
    if window_words < 1 or block_bytes < 1:
        raise ValueError("window_words and block_bytes must be positive")
    texts = documents.select(
        documents[id_col].cast("long").alias("id"),
        documents[text_col].cast("string").alias("text"),
    )
    assigned_df, tree = _assign_blocks(texts, block_bytes)
    steps = _BlockSteps(
        window_words, tree, row_width=max(COUNTERS_PER_BYTE * block_bytes, 1)
    )

    # All three steps reuse this single shuffle of the texts.
    blocks = tree.at_nodes(assigned_df, "block")
    sketches_df = blocks.applyInArrow(lambda block: steps.sketch(block), MESSAGES)
    candidates_df = blocks.cogroup(
        tree.at_nodes(tree.answers(sketches_df, Sketch))
    ).applyInArrow(lambda block, responses: steps.nominate(block, responses), MESSAGES)
    deduplicated_df = blocks.cogroup(
        tree.at_nodes(tree.answers(candidates_df, FirstSeen))
    ).applyInArrow(
        lambda block, responses: steps.cut(block, responses),
        "id long, n_words long, removed_spans array<struct<start long, end long>>, kept binary",
    )
    return deduplicated_df.select(
        col("id").alias(id_col),
        "n_words",
        expr(
            "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        "removed_spans",
        col("kept").cast("string").alias("kept_text"),
    )
