"""Remove exact and near-duplicate lines by edit distance, using only Spark SQL.

Lines are shuffled as digests and segment keys. Text is fetched only for lines that share a key with
another line, and compared in a semi-join that stops at the first match without emitting pairs.

Lines that share a key form a bucket. Its "owners" are the lines that have the key as one of their
own segments; the rest only probe it. Templated lines skew a bucket without matching each other, so
skewed buckets are re-segmented based on the positions where their owners differ.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stayscope.functions.sql import named_columns
from stayscope.llm.edit_distance import (
    SIGNATURE_BITS_PER_EDIT,
    EditThreshold,
    alphabet_keys,
    bounded_edit_distance,
    keys_at_cuts,
    segment_keys,
    signature,
)
from stayscope.llm.frames import id_sort_key, materialize_for_join, with_struct_fields
from stayscope.operators.joins import join_lookup
from stayscope.storage import materialize

MAX_EDITS = 2
CHARS_PER_EDIT = 10
# Buckets with more owners are re-split as long as each split divides that count by ``SHRINKAGE``.
# Buckets that remain skewed are split by alphabet keys, and finally into tiles.
CROWDED_LINES = 64
SHRINKAGE = 4
TILE_LINES = 2_000
# Owners sampled per bucket to choose cut points. Cut points affect performance, never the result.
SURVEYED_LINES = 16

_PADDING = " \t\r"
_DOCUMENT = ["id", "version"]
_PLACE = [*_DOCUMENT, "line_no"]
_LINE = ["place", "line", "length", "signature"]


def _split(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    """Trim a line only if it has surrounding whitespace, since trimming scans the whole line."""
    is_padded = [
        test(char) for test in (line.startswith, line.endswith) for char in _PADDING
    ]
    return when(reduce(or_, is_padded), btrim(line, lit(_PADDING))).otherwise(line)


def _lines(texts: DataFrame) -> DataFrame:
    """Return every non-blank line with its location and a 128-bit digest."""
    numbered = texts.select(
        *_DOCUMENT, posexplode(_split(col("text"))).alias("line_no", "raw")
    )
    # Use a generator so that predicate pushdown does not trim every line a second time.
    lines = numbered.select(
        *_PLACE, explode(array(_trim_line(col("raw")))).alias("line")
    )
    return lines.filter("line != ''").selectExpr(
        "*", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
    )


def _distinct_lines(texts: DataFrame, allowance: EditThreshold) -> DataFrame:
    """Return each digest's ``first`` location, number of ``copies`` and segment ``keys``."""
    keys = segment_keys(col("line"), col("length"), allowance)
    return materialize(
        _lines(texts)
        .withColumn("length", length("line"))
        .select("high", "low", struct(*_PLACE).alias("place"), keys.alias("keys"))
        .groupBy("high", "low")
        .agg(*named_columns(first="min(place)", copies="count(*)", keys="first(keys)"))
    )


def _find_exact_duplicates(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the location of every occurrence of a line after the first."""
    duplicates = distinct_lines.filter("copies > 1").drop("keys")
    occurrences = _lines(texts).select("high", "low", *_PLACE)
    matched = join_lookup(
        occurrences,
        duplicates,
        ["high", "low"],
        "copies",
        size=128 * duplicates.count(),
    )
    return matched.filter(struct(*_PLACE) > col("first")).select(*_PLACE)


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with an owner and another entry, adding ``lines`` and ``owners`` counts."""
    # Include large buckets with no owner, so that the lookup join treats them as skewed keys.
    bucket_sizes = materialize(
        entries.groupBy("bucket")
        .agg(*named_columns(lines="count(*)", owners="count_if(own)"))
        .filter(f"lines > IF(owners > 0, 1, {CROWDED_LINES})")
    )
    return join_lookup(entries, bucket_sizes, ["bucket"], "lines").filter("owners > 0")


def _generate_candidates(
    texts: DataFrame, distinct_lines: DataFrame, allowance: EditThreshold
) -> DataFrame:
    """Return one entry, including the line text, for each key of a line in a shared bucket."""
    entries = (
        distinct_lines.select("first.*", posexplode("keys").alias("position", "bucket"))
        .filter("bucket IS NOT NULL")
        .select(
            *_PLACE, "bucket", (col("position") <= allowance.max_edits).alias("own")
        )
    )
    entry = struct("line_no", "bucket", "own", "lines", "owners")
    by_document = _filter_shared_buckets(entries).groupBy(*_DOCUMENT)
    doc_entries = by_document.agg(collect_list(entry).alias("wanted"))

    def with_line(entry: Column) -> Column:
        return entry.withField("line", _trim_line(get("raw", entry["line_no"])))

    # Deduplicate: copies of a row never match each other, so all their pairs would be compared.
    candidates = (
        texts.join(
            materialize_for_join(doc_entries, 64 + 56 * size("wanted")), _DOCUMENT
        )
        .select(*_DOCUMENT, _split(col("text")).alias("raw"), "wanted")
        .select(*_DOCUMENT, inline(transform("wanted", with_line)))
        .distinct()
    )
    features = {"length": length("line"), "signature": signature(col("line"))}
    return materialize(
        candidates.withColumns({"place": struct(*_PLACE)} | features).drop(*_PLACE)
    )


def _compute_segment_cuts(
    skewed_entries: DataFrame, allowance: EditThreshold
) -> DataFrame:
    """Compute per-bucket ``cuts`` that balance the owners' character diversity across segments."""
    sampled = skewed_entries.filter(
        f"own AND pmod(xxhash64(bucket, place), owners) < {SURVEYED_LINES}"
    )
    # Square the count so that an outlier has little weight next to positions where most lines differ.
    positions = (
        sampled.select("bucket", "lines", "length", posexplode(split("line", "")))
        .groupBy("bucket", "lines", "length", "pos")
        .agg(*named_columns(variety="pow(count(DISTINCT col) - 1, 2) + 1e-3"))
    )
    window = Window.partitionBy("bucket")
    cumulative = F.sum("variety").over(window.orderBy("pos")) - col("variety") / 2
    segment = (
        cumulative
        / F.sum("variety").over(window)
        * (allowance.as_shorter(col("length")) + 1)
    )
    cuts = [
        count_if(col("segment") < boundary)
        for boundary in range(allowance.max_edits + 2)
    ]
    return materialize(
        positions.withColumn("segment", segment)
        .groupBy("bucket", "lines")
        .agg(array(*cuts).cast("array<int>").alias("cuts"))
    )


def _split_buckets(entries: DataFrame, sub_keys: Column) -> DataFrame:
    """Rebucket entries by each ``key, in_place`` in ``sub_keys``, or into one fallback if none."""
    rebucketed = entries.withColumn("part", explode_outer(sub_keys)).select(
        *_LINE,
        *named_columns(
            bucket="xxhash64(bucket, part.key)",
            own="own AND part.in_place IS NOT FALSE",
            owners_before="owners",
        ),
    )
    return materialize(_filter_shared_buckets(rebucketed))


def _split_skewed_buckets(entries: DataFrame, allowance: EditThreshold) -> DataFrame:
    """Split skewed buckets until they are small or stop shrinking, keeping every matching pair."""
    columns, line = entries.columns, col("line")
    is_skewed = col("owners") > CROWDED_LINES
    has_shrunk = col("owners") * SHRINKAGE <= col("owners_before")
    by_cuts = keys_at_cuts(line, col("length"), col("cuts"), allowance)
    by_alphabet = transform(
        alphabet_keys(line, allowance.max_edits),
        lambda key: struct(key.alias("key"), lit(True).alias("in_place")),
    )

    completed = [entries.filter(~is_skewed)]
    stalled = []
    pending = entries.filter(is_skewed)
    while pending.count():
        with_cuts = join_lookup(
            pending.drop("lines"),
            _compute_segment_cuts(pending, allowance),
            ["bucket"],
            "lines",
        )
        entries = _split_buckets(with_cuts, by_cuts)
        completed.append(entries.filter(~is_skewed))
        stalled.append(entries.filter(is_skewed & ~has_shrunk))
        pending = entries.filter(is_skewed & has_shrunk)
    if stalled:
        completed.append(_split_buckets(reduce(DataFrame.union, stalled), by_alphabet))
    return reduce(DataFrame.union, (df.select(columns) for df in completed))


def _near_repeats(entries: DataFrame, allowance: EditThreshold) -> DataFrame:
    """Return the locations of entries within the edit threshold of an earlier entry.

    Every pair must include an owner, so there are two passes (the ``heat`` column): all lines
    against earlier owners, then owners against earlier non-owners. Both sides of a large pass are
    hashed into tiles, and every pair of tiles is joined.
    """
    size_exprs = {
        "later": "if(heat = 1, lines, owners)",
        "earlier": "if(heat = 1, owners, lines - owners)",
    }

    def build_join_side(side: str, other_side: str, passes_expr: str) -> DataFrame:
        tiles, other_tiles = (
            f"ceil({size_exprs[s]} / {TILE_LINES})" for s in (side, other_side)
        )
        return (
            entries.withColumn("heat", explode(expr(passes_expr)))
            .filter(f"{size_exprs[other_side]} > 0")
            .withColumn("tile", expr(f"pmod(xxhash64(place), greatest({tiles}, 1))"))
            .withColumn("other_tile", expr(f"explode(sequence(0, {other_tiles} - 1))"))
            .alias(side)
        )

    later = build_join_side("later", "earlier", "if(own, array(1, 2), array(1))")
    earlier = build_join_side("earlier", "later", "array(if(own, 1, 2))")
    keys_match = expr(
        "later.bucket = earlier.bucket AND later.heat = earlier.heat"
        " AND later.tile = earlier.other_tile AND later.other_tile = earlier.tile"
    )
    allowed_edits = allowance.as_longer(greatest("later.length", "earlier.length"))
    hamming_distance = expr("bit_count(later.signature ^ earlier.signature)")
    pair = col("later.line"), col("earlier.line")
    is_duplicate = (
        (hamming_distance <= SIGNATURE_BITS_PER_EDIT * allowed_edits)
        & expr("later.place > earlier.place")
        & (bounded_edit_distance(*pair, allowance.max_edits) <= allowed_edits)
    )
    return later.join(
        earlier.hint("merge"), keys_match & is_duplicate, "left_semi"
    ).select("place.*")


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    chars_per_edit: int = CHARS_PER_EDIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line.

    Two lines may differ by one edit per ``chars_per_edit`` characters of the longer line, up to
    ``max_edits``. Earlier means a smaller id, or a smaller line number in the same document. Lines
    are compared against the original input, ignoring leading and trailing spaces, tabs and carriage
    returns. Blank lines are always kept.

    Every row is returned with all its columns and the deduplicated text. ``n_lines``, ``n_removed``
    and ``removed_lines`` (zero-based) replace any existing columns with those names. Null text
    stays null and has no lines, and empty input gives empty output. Rows with the same id and text
    count as one document and get the same result; different texts with the same id are ordered by
    hash, and null ids sort last. Comparing a line uses about 100 bytes of heap per character.
    """
    allowance = EditThreshold(max_edits, chars_per_edit)
    text = documents[text_col].cast("string")
    sort_key = id_sort_key(documents[id_col])
    version = xxhash64(text)
    texts = documents.select(
        sort_key.alias("id"), version.alias("version"), text.alias("text")
    )

    distinct_lines = _distinct_lines(texts, allowance)
    near_duplicates = _near_repeats(
        _split_skewed_buckets(
            _generate_candidates(texts, distinct_lines, allowance), allowance
        ),
        allowance,
    )
    removals = materialize_for_join(
        _find_exact_duplicates(texts, distinct_lines)
        .union(near_duplicates)
        .groupBy(*_DOCUMENT)
        .agg(sort_array(collect_set("line_no")).alias("numbers")),
        64 + 4 * size("numbers"),
    )

    join_condition = (sort_key == removals["id"]) & (version == removals["version"])
    joined = documents.join(removals, join_condition, "left")
    removed = coalesce(removals["numbers"], array().cast("array<int>"))
    fields = struct(
        when(size(removed) > 0, _drop_lines(text, removed))
        .otherwise(text)
        .alias(text_col),
        coalesce(array_size(_split(text)), lit(0)).cast("long").alias("n_lines"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed_lines"),
    )
    return with_struct_fields(joined, fields).drop(
        *(removals[name] for name in removals.columns)
    )


def _drop_lines(text: Column, numbers: Column) -> Column:
    """Return the text with the given zero-based line numbers removed."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(kept_indices, lambda i: get(lines, i)), "\n")

    return transform(array(_split(text)), join_remaining_lines)[0]
