"""Near-duplicate detection using SimHash fingerprints bucketed by covering-code anchors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    split,
    substring_index,
    transform,
    xxhash64,
)

from stayscope.functions.sql import named_columns
from stayscope.llm.arrays import to_bits, from_bits
from stayscope.llm.components import connected_components
from stayscope.llm.covering import AnchorEnumerator
from stayscope.llm.frames import salted_left_join, document_key, filter_by_keys
from stayscope.llm.words import chunk_at_whitespace, map_texts
from stayscope.operators.joins import join_lookup
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Anchors with more fingerprints than this are tiled. Skew is estimated from a 1-in-N sample.
TILE_FINGERPRINTS = 1 << 14
COUNTED_ONE_IN = 64

_FINGERPRINTS_AT_ONCE = 512


def _shingle_hashes(content: bytes, size: int) -> Iterator[list[int]]:
    """Yield the hashes of a text's shingles, one chunk at a time."""
    words, n_words = [], 0
    for chunk in chunk_at_whitespace(content):
        new_words = chunk.lower().split()
        words, n_words = words[
            max(len(words) - size + 1, 0) :
        ] + new_words, n_words + len(new_words)
        shingles = zip(*(words[offset:] for offset in range(size)))
        yield [
            xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
            for shingle in shingles
        ]
    if 0 < n_words < size:
        yield [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than one
    shingle is hashed as a single shingle; null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), np.bool_)
        for row, content in enumerate(texts.cast(pa.binary()).to_pylist()):
            bit_counts = n_shingles = 0
            for hashes in _shingle_hashes(content, shingle_words):
                bit_counts += to_bits(np.array(hashes, np.uint64)).sum(
                    axis=0, dtype=np.uint32
                )
                n_shingles += len(hashes)
            majority_bits[row] = bit_counts > n_shingles // 2
        return pa.array(from_bits(majority_bits).view(np.int64))

    return map_texts(compute_fingerprints, "long", text)


def _replicate_to_anchors(distinct_fingerprints: DataFrame, distance: int) -> DataFrame:
    """Replicate each fingerprint to the anchors within the covering radius plus ``distance``.

    A pair only needs comparing at the higher of its two home anchors, which halves the replication.
    """
    home_enumerator = AnchorEnumerator(0)
    nearby_enumerator = AnchorEnumerator(distance)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_AT_ONCE):
                chunk = batch.slice(start, _FINGERPRINTS_AT_ONCE)
                fingerprints = chunk["fingerprint"].to_numpy()
                rows, anchors = nearby_enumerator.near(fingerprints)
                keep_mask = anchors >= home_enumerator.near(fingerprints)[1][rows]
                yield chunk.take(rows[keep_mask]).append_column(
                    "anchor", pa.array(anchors[keep_mask])
                )

    return distinct_fingerprints.select("fingerprint").mapInArrow(
        replicate, "fingerprint long, anchor long"
    )


def fingerprint_links(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are joined on their home anchor with those replicated to it. For skewed anchors,
    both sides are hash-partitioned into tiles, and each pair of tiles gets its own join key.
    """
    sampled = distinct_fingerprints.filter(
        pmod(xxhash64("fingerprint"), lit(COUNTED_ONE_IN)) == 0
    )
    by_anchor = _replicate_to_anchors(sampled, max_distance).groupBy("anchor")
    tile_counts = by_anchor.agg(
        *named_columns(tiles=f"ceil(count(*) * {COUNTED_ONE_IN} / {TILE_FINGERPRINTS})")
    )
    skewed_anchors = materialize(tile_counts.filter("tiles > 1"))
    lookup_bytes = 32 * skewed_anchors.count()

    def replicate_to_tiles(distance: int) -> DataFrame:
        replicas = _replicate_to_anchors(distinct_fingerprints, distance)
        return join_lookup(
            replicas, skewed_anchors, ["anchor"], "tiles", lookup_bytes
        ).selectExpr(
            "fingerprint",
            "anchor",
            "pmod(xxhash64(fingerprint, anchor), coalesce(tiles, 1))",
            "explode(sequence(0, coalesce(tiles, 1) - 1))",
        )

    join_key = expr(
        "if(tile + home_tile = 0, anchor, xxhash64(anchor, tile, home_tile)) meeting"
    )
    build_side = replicate_to_tiles(0).toDF(
        "home_fingerprint", "anchor", "home_tile", "tile"
    )
    probe_side = replicate_to_tiles(max_distance).toDF(
        "fingerprint", "anchor", "tile", "home_tile"
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("home_fingerprint")))
    return (
        probe_side.select("fingerprint", join_key)
        .join(
            build_side.select("home_fingerprint", join_key).hint("shuffle_hash"),
            "meeting",
        )
        .filter(distance.between(1, max_distance))
        .select("fingerprint", "home_fingerprint")
    )


def _assign_components(
    fingerprints: DataFrame, max_distance: int, aliases: DataFrame | None = None
) -> DataFrame:
    """Add ``least``, the component's minimum key, to each materialized ``key, fingerprint`` row.

    The graph nodes are fingerprints, so keys may be null or duplicated and are not shuffled in the
    anchor join. ``aliases`` repeats some of the rows with a second fingerprint, ``alias``.
    """
    nodes = fingerprints.select("key", "fingerprint")
    if aliases is not None:
        nodes = nodes.union(aliases.select("key", "alias"))
    distinct_fingerprints = materialize(
        nodes.groupBy("fingerprint").agg(F.min("key").alias("own"))
    )
    edges = fingerprint_links(distinct_fingerprints, max_distance)
    if aliases is not None:
        edges = edges.union(aliases.select("fingerprint", "alias"))
    components = connected_components(edges)
    roots = (
        components.select("component_id")
        .distinct()
        .select("component_id", "component_id")
    )
    members = components.union(roots).toDF("fingerprint", "root")
    root_min_keys = (
        members.join(distinct_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("least"))
    )
    member_min_keys = salted_left_join(
        members, root_min_keys, "root", spread_by="fingerprint"
    )
    labelled = distinct_fingerprints.join(
        member_min_keys, "fingerprint", "left"
    ).select("fingerprint", coalesce("least", "own").alias("least"))
    return salted_left_join(fingerprints, labelled, "fingerprint", spread_by="key")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the component's minimum id).

    Fingerprints are deduplicated before comparison, so exact copies add no comparisons. Null and
    blank texts have fingerprint 0 and are matched like any other. Duplicate rows get the same
    result, and a shared id does not connect rows. Rows with null ids are matched too; a group of
    only such rows has a null ``component_id``. Other columns are ignored, and empty input gives
    empty output. Texts are not shuffled; a long text is processed in chunks, using twice its size
    in memory.
    """
    fingerprint = simhash(documents[text_col], shingle_words)
    fingerprints = documents.select(documents[id_col].cast("long"), fingerprint)
    groups = _assign_components(
        materialize(fingerprints.toDF("key", "fingerprint")), max_distance
    )
    return groups.select("key", "fingerprint", "least").toDF(
        id_col, "fingerprint", "component_id"
    )


def _alias_fingerprints(
    fingerprints: DataFrame, originals: DataFrame, shingle_words: int
) -> DataFrame:
    """Match rows to their source in ``originals`` (id, text), adding its SimHash as ``alias``."""
    line_hashes = array_distinct(
        transform(split("text", "\n"), lambda line: F.hash(line))
    )
    original_fingerprints = originals.toDF("id", "text").select(
        "id",
        simhash(col("text"), shingle_words).alias("alias"),
        line_hashes.alias("lines"),
    )
    original_lines = (
        materialize(original_fingerprints)
        .dropna()
        .distinct()
        .select("id", "alias", explode("lines"))
    )
    join_condition = expr("key.id = id AND first_line = col AND alias != fingerprint")
    matched = fingerprints.distinct().join(original_lines.hint("merge"), join_condition)
    return materialize(matched.select("key", "fingerprint", "alias"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, all columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Among rows with the same id
    and text, an arbitrary one is kept. Groups are defined as in ``near_duplicate_groups``.

    Near duplicates no longer look alike once their shared lines are removed. If lines were removed
    from ``documents``, pass their ``originals``: each row is then also matched via the original
    text that has the same id and contains its first line. Unmatched originals have no effect.
    """
    key = document_key(documents[id_col], documents[text_col])
    fingerprint = simhash(documents[text_col], shingle_words)
    first_line_hash = F.hash(substring_index(documents[text_col], "\n", 1))
    fingerprints = documents.select(key, fingerprint, first_line_hash).toDF(
        "key", "fingerprint", "first_line"
    )
    fingerprints = materialize(fingerprints)
    aliases = None
    if originals is not None:
        aliases = _alias_fingerprints(
            fingerprints, originals.select(id_col, text_col), shingle_words
        )
    duplicates = materialize(
        _assign_components(fingerprints, max_distance, aliases)
        .groupBy("key")
        .agg(*named_columns(copies="count(*)", stays="bool_or(key = least)"))
        .filter("copies > 1 OR NOT stays")
    )
    unique_rows = filter_by_keys(documents, key, duplicates.select("key"), listed=False)
    exact_duplicate_keys = duplicates.filter("stays").select("key")
    if exact_duplicate_keys.count() == 0:
        return unique_rows
    exact_duplicates = filter_by_keys(documents, key, exact_duplicate_keys, listed=True)
    return unique_rows.union(exact_duplicates.dropDuplicates([id_col, text_col]))
