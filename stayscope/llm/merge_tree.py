"""Merge per-block summaries by hash range and send the merge results back to each block.

A corpus summary, such as a sketch, grows with the corpus, so its hash range is partitioned into as
many shards as there are blocks. Sending a row from every block to every shard would be quadratic in
the corpus size. Instead, each node sends at most ``MAX_FAN`` rows to nodes that merge them and
forward narrower ranges. Responses follow the same route in reverse, as one bit per entry.
"""

from dataclasses import dataclass
from itertools import count, pairwise
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_FAN = 4096
# ``note`` is opaque metadata that is returned unchanged with the response.
MESSAGES = "sender int, receiver int, entries long, content binary, note binary"


class Summary(Protocol):
    """A collection of entries that can be merged across blocks."""

    def __len__(self) -> int:
        """Return the number of entries."""

    def merge(self) -> tuple[Self, np.ndarray, np.ndarray]:
        """Return the merged entries in shard order, and each input's merged index and flag so far."""

    def shards(self, num_shards: int) -> np.ndarray:
        """Return the shard id of each merged entry."""

    def pack(self, start: int, end: int) -> bytes:
        """Serialize a contiguous range of merged entries."""

    @classmethod
    def unpack(cls, payloads: list[bytes]) -> Self:
        """Deserialize the payloads and concatenate their entries in order."""


def _build_messages(
    sender: int, receivers: list, entries: list, payloads: list, notes: list
) -> pa.Table:
    return pa.table(
        {
            "sender": pa.array([sender] * len(receivers), pa.int32()),
            "receiver": pa.array(receivers, pa.int32()),
            "entries": pa.array(entries, pa.int64()),
            "content": pa.array(payloads, pa.binary()),
            "note": pa.array(notes, pa.binary()),
        }
    )


def to_bitmap(mask: np.ndarray) -> bytes:
    return np.packbits(mask).tobytes()


def from_bitmap(bitmap: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size).view(np.bool_)


def decode_response_masks(responses: pa.Table) -> np.ndarray:
    """Decode a node's responses into one boolean mask, in the order its entries were sent."""
    responses = responses.sort_by("sender")
    masks = map(
        from_bitmap, responses["content"].to_pylist(), responses["entries"].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.bool_), *masks])


@dataclass(frozen=True)
class MergeTree:
    """A merge tree with ``hops`` levels of ``fan ** hops`` nodes; blocks feed the first level."""

    fan: int
    hops: int

    @classmethod
    def over(cls, blocks: int) -> "MergeTree":
        """Build the tree with the fewest hops, then the fewest nodes, that fits ``blocks``."""
        hops = next(hops for hops in count(1) if MAX_FAN**hops >= blocks)
        return cls(next(fan for fan in count(1) if fan**hops >= blocks), hops)

    @property
    def nodes(self) -> int:
        return self.fan**self.hops

    def at_nodes(self, df: DataFrame, node_col: str = "receiver") -> GroupedData:
        """Group rows by node id, with one partition per node."""
        return df.repartitionById(self.nodes, node_col).groupBy(node_col)

    def send(
        self, merged: Summary, sender: int, hop: int = 1, note: bytes = b""
    ) -> pa.Table:
        """Build the ``MESSAGES`` that route a node's merged entries one hop towards their shards."""
        num_ranges = self.fan**hop
        receivers = sender // num_ranges * num_ranges + merged.shards(self.nodes) // (
            self.nodes // num_ranges
        )
        starts = np.flatnonzero(np.diff(receivers, prepend=-1)).tolist()
        spans = list(pairwise([*starts, len(merged)]))
        sizes = [end - start for start, end in spans]
        payloads = [merged.pack(*s) for s in spans]
        notes = [b"" if start else note for start in starts]
        return _build_messages(
            sender, receivers[starts].tolist(), sizes, payloads, notes
        )

    def answers(
        self, messages: DataFrame, kind: type[Summary], hop: int = 1
    ) -> DataFrame:
        """Return one response per message: a bitmap of the entries flagged by a merge at any hop."""

        def merge_and_forward(received: pa.Table) -> pa.Table:
            merged, _, _ = kind.unpack(received["content"].to_pylist()).merge()
            return self.send(merged, received["receiver"][0].as_py(), hop + 1)

        def respond(received: pa.Table, responses: pa.Table | None) -> pa.Table:
            _, merged_indices, mask = kind.unpack(
                received["content"].to_pylist()
            ).merge()
            if responses is not None:
                mask |= decode_response_masks(responses)[merged_indices]
            senders, sizes, notes = (
                received[c].to_pylist() for c in ("sender", "entries", "note")
            )
            bitmaps = [
                to_bitmap(part) for part in np.split(mask, np.cumsum(sizes)[:-1])
            ]
            return _build_messages(
                received["receiver"][0].as_py(), senders, sizes, bitmaps, notes
            )

        by_node = self.at_nodes(messages)
        if hop == self.hops:
            return by_node.applyInArrow(
                lambda received: respond(received, None), MESSAGES
            )
        responses = self.answers(
            by_node.applyInArrow(merge_and_forward, MESSAGES), kind, hop + 1
        )
        return by_node.cogroup(self.at_nodes(responses)).applyInArrow(respond, MESSAGES)
