"""Vectorised tokenisation and word hashing for Arrow batches of text."""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stayscope.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, prefix_sums
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

PIECE_BYTES = 1 << 18
PIECE_ROWS = 1 << 12

# Unicode scripts that are written without spaces between words.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")

_UNSPACED = "[" + "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS) + r"]\pM*"
_SPACE = re.compile(rb"\s")
_NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IN_TERM = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of null-free texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive sub-batches of whole texts, replacing nulls with empty strings.

    Each has at most ``PIECE_ROWS`` texts, and at most ``PIECE_BYTES`` unless it is a single text.
    A task's working memory therefore scales with its longest text, not the input batch size.
    """
    bounds = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        rows_in_budget = (
            np.searchsorted(bounds, bounds[start] + PIECE_BYTES, "right") - 1 - start
        )
        num_rows = min(max(rows_in_budget, 1), PIECE_ROWS)
        yield texts.slice(start, num_rows).fill_null("").cast(pa.string())
        start += num_rows


def chunk_at_whitespace(content: bytes) -> Iterator[bytes]:
    """Split a text into chunks, each ending at the first whitespace after ``PIECE_BYTES``."""
    start = 0
    while match := _SPACE.search(content, start + PIECE_BYTES):
        yield content[start : match.end()]
        start = match.end()
    yield content[start:]


def slice_long_text(batch: pa.Array) -> Iterator[pa.Array]:
    """Split a single-text batch with ``chunk_at_whitespace``; pass larger batches through."""
    if len(batch) > 1:
        return iter([batch])
    return (
        pa.array([chunk], pa.string())
        for chunk in chunk_at_whitespace(text_bytes(batch)[0])
    )


def iter_aligned_pieces(
    texts: pa.Array, *others: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield each sub-batch from ``pieces`` with the matching rows of the other arrays."""
    start = 0
    for batch in pieces(texts):
        yield batch, *(other.slice(start, len(batch)) for other in others)
        start += len(batch)


def map_texts(
    func: Callable[..., pa.Array], return_type: str, text: Column, *others: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It must return one value per text.

    The function also receives the matching rows of any other columns.
    """

    @arrow_udf(return_type)
    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch) for batch in iter_aligned_pieces(*arrays)]
        )

    return apply_in_batches(make_valid_utf8(text.cast("string")), *others)


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as byte ranges of ``data``; text ``i`` has ``counts[i]`` words.

    For a passage of a long text, ``words_before`` and ``characters_before`` give its offset.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    words_before: int = 0
    characters_before: int = 0

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace without normalising."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Extract lowercase runs of letters, marks and digits, preserving character offsets."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls._split(pc.utf8_lower(cleaned), _IN_TERM)

    @classmethod
    def segmented(cls, texts: pa.Array) -> "Words":
        """Like ``normalised``, but treat each character of the ``UNSPACED_SCRIPTS`` as a word."""
        return cls.normalised(pc.replace_substring_regex(texts, _UNSPACED, r" \0 "))

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        data, text_bounds = text_bytes(pc.binary_join_element_wise(texts, "", " "))
        word_mask = np.frombuffer(data.translate(word_byte_table), np.bool_)
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        counts = np.diff(np.searchsorted(starts, text_bounds))
        return cls(data, text_bounds, starts, edges[1::2] - starts, counts)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return prefix_sums(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash all bytes of each word to 64 bits; different seeds give unrelated hashes."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        extra_blocks = (self.lengths - 1) >> 3
        block_range = np.arange(extra_blocks.max(initial=0) + 1, dtype=np.uint64)
        keys = mix64((block_range + 1 + (seed << 32)) * GOLDEN_GAMMA)
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]) ^ keys[0]
        )
        hashes += self.lengths.astype(np.uint64) * keys[0]

        long_words = np.flatnonzero(extra_blocks)
        word = np.repeat(long_words, extra_blocks[long_words])
        block = concat_ranges(np.ones_like(long_words), extra_blocks[long_words])
        mask = _LOW_BYTES[np.minimum(self.lengths[word] - 8 * block, 8)]
        np.add.at(
            hashes,
            word,
            mix64((blocks[self.starts[word] + 8 * block] & mask) ^ keys[block]),
        )
        return hashes

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``size``-word n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def iter_passages(
    batch: pa.Array, split: Callable[[pa.Array], Words], overlap: int
) -> Iterator[Words]:
    """Tokenise a batch, splitting a single long text into passages that share ``overlap`` words.

    Every n-gram of up to ``overlap`` words is fully contained in a passage, at any text length.
    """
    chunks = slice_long_text(batch)
    words = split(next(chunks))
    for chunk in chunks:
        consumed = max(len(words.starts) - overlap, 0)
        if consumed:
            yield words
        offset = (
            words.starts[consumed - 1] + words.lengths[consumed - 1] if consumed else 0
        )
        words = replace(
            split(pa.array([words.data[offset:-1].decode() + chunk[0].as_py()])),
            words_before=words.words_before + consumed,
            characters_before=words.characters_before
            + len(words.data[:offset].decode()),
        )
    yield words
