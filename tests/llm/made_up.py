"""Synthetic text and tables for the corpus tests; nothing here comes from a real document."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "vas", "ne", "or", "shi", "pa", "é", "ñu")
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "id score lang_pred predicted statistics label blob_id content spans fingerprint component_id "
    "node block n_words n_removed item_id cell probability tokens topic n_tokens values version "
    "line numbers removed_lines vector digest key least copies license_matches _salt"
).split()


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def edited(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀 "
) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        added, removed = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * added + text[pos + removed :]
    return text


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by merging sets."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
