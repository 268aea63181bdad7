"""Separate duplicate candidates from rows with unique keys, so that unique rows can skip a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from stayscope.functions.sql import named_columns
from stayscope.operators.reshape import union_tables
from stayscope.storage import materialize

# Maximum number of 64-bit words in the broadcast Bloom filter, regardless of input size.
SIEVE_WORDS = 1 << 20


def split_duplicate_candidates(
    df: DataFrame, key: str, *others: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into duplicate candidates and rows whose ``key`` is unique across ``df`` and ``others``.

    Only key hashes are shuffled. Duplicate hashes populate a Bloom filter of bounded size; as it
    saturates, more unique rows become candidates (false positives). Null is treated as a regular key.
    """
    key_hash = xxhash64(col(key).cast("string")).alias("_digest")
    word_index = f"pmod(shiftright(_digest, 12), {SIEVE_WORDS})"
    mask = "(shiftleft(1L, int(_digest & 63)) | shiftleft(1L, int(shiftright(_digest, 6) & 63)))"
    counts = (
        union_tables(table.select(key_hash) for table in (df, *others))
        .groupBy("_digest")
        .count()
    )
    bloom_filter = materialize(
        counts.filter("`count` > 1")
        .groupBy(*named_columns(_word=word_index))
        .agg(*named_columns(_bits=f"bit_or({mask})"))
    )
    hashed = df.select("*", key_hash)
    might_contain = expr(f"{word_index} = _word AND _bits & {mask} = {mask}")
    return (
        hashed.join(broadcast(bloom_filter), might_contain, "left_semi").drop(
            "_digest"
        ),
        hashed.join(broadcast(bloom_filter), might_contain, "left_anti").drop(
            "_digest"
        ),
    )
