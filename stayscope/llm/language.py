"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8

from stayscope.functions.sql import literal, named_columns
from stayscope.llm.arrays import to_list_array, concat_ranges, prefix_sums
from stayscope.llm.frames import SelfContainedModel, with_struct_fields
from stayscope.llm.words import map_texts, pieces, text_bytes
from stayscope.session import register_pickle_by_value
from stayscope.storage import materialize, staged

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MODEL_BYTES = 256 << 20
# A task flushes its counts at this size, which bounds memory regardless of the number of labels.
COUNT_BYTES = 64 << 20
CHARACTERS_AT_ONCE = 1 << 19
CELLS_AT_ONCE = 1 << 20

_CELL_BYTES = 8
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Lowercase n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.bits <= 20:
            raise ValueError(
                "n-grams need a length of at least 1 and 1 to 20 hash bits"
            )

    def count(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse ``(rows, buckets, counts)`` matrices that sum to a batch's n-gram counts."""
        padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        content = text_bytes(padded)[0].decode()
        offsets = prefix_sums(pc.utf8_length(padded).to_numpy())
        row_prefixes = np.arange(len(texts), dtype=np.uint32) << self.bits
        for start in range(0, len(content), CHARACTERS_AT_ONCE):
            chunk = content[start : start + CHARACTERS_AT_ONCE + self.longest - 1]
            chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            rows = np.repeat(
                row_prefixes, np.diff(np.clip(offsets - start, 0, len(chars)))
            )
            cells = []
            hashes = np.ones(len(chars) + 1, np.uint32)
            for shift in range(self.longest):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars[shift:]
                ) * _MULTIPLIER
                is_valid = rows[: len(hashes)] == rows[shift:]
                is_valid[CHARACTERS_AT_ONCE:] = False
                cells.append((rows[shift:] | (hashes >> (32 - self.bits)))[is_valid])
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            yield cells >> self.bits, cells & ((1 << self.bits) - 1), counts


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, their log priors, and a sparse (CSR) matrix of log probabilities.

    A bucket not seen in a language has the default log probability ``log_unseen``. For bucket
    ``b``, entries ``bounds[b]`` to ``bounds[b + 1]`` hold the indices of the languages it occurs in
    (``users``) and its log probability increase over that default (``gains``). A spurious label
    therefore only adds entries for the buckets in its own texts.
    """

    ngrams: NGrams
    languages: list[str]
    log_priors: np.ndarray
    log_unseen: np.ndarray
    bounds: np.ndarray
    users: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, ngrams: NGrams, by_language: pa.Table) -> "LanguageModel":
        """Build a model from ``lang, log_prior, log_unseen`` and list columns ``buckets, gains``."""
        by_language = by_language.sort_by("lang")
        buckets, gains = (
            pc.list_flatten(by_language[c]).to_numpy() for c in ("buckets", "gains")
        )
        sizes = pc.list_value_length(by_language["buckets"]).to_numpy()
        order = np.argsort(buckets, kind="stable")
        return cls(
            ngrams,
            by_language["lang"].to_pylist(),
            by_language["log_prior"].to_numpy(),
            by_language["log_unseen"].to_numpy(),
            prefix_sums(np.bincount(buckets, minlength=1 << ngrams.bits)),
            np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order],
            gains[order],
        )

    def by_language(self) -> pa.Table:
        """Convert the model to a table with one row per language; the inverse of ``of``."""
        order = np.argsort(self.users, kind="stable")
        sizes = np.bincount(self.users, minlength=len(self.languages))
        buckets = np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )
        return pa.table(
            {
                "lang": pa.array(self.languages, pa.string()),
                "log_prior": self.log_priors,
                "log_unseen": self.log_unseen,
                "buckets": to_list_array(buckets[order], sizes),
                "gains": to_list_array(self.gains[order], sizes),
            }
        )

    def predict(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and its posterior probability ``score``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the first language. Existing columns with these names are
        replaced, duplicate rows get the same score, and empty input gives empty output. Long texts
        are processed in chunks, using a few times their size in memory. No shuffle is required.
        """
        model = documents.sparkSession.sparkContext.broadcast(SelfContainedModel(self))
        batch_size = max(CELLS_AT_ONCE // max(len(self.languages), 1), 1)

        def classify(texts: pa.Array) -> pa.Array:
            batches = (
                texts.slice(start, batch_size)
                for start in range(0, len(texts), batch_size)
            )
            return pa.concat_arrays([model.value._classify(batch) for batch in batches])

        prediction = map_texts(
            classify, "lang_pred string, score double", documents[text_col]
        )
        return with_struct_fields(documents, prediction)

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return the log prior plus the n-gram log likelihood for each text and language."""
        joint = np.tile(self.log_priors, (len(texts), 1))
        for rows, buckets, counts in self.ngrams.count(texts):
            joint += np.outer(np.bincount(rows, counts, len(texts)), self.log_unseen)
            starts = self.bounds[buckets]
            sizes = self.bounds[buckets + 1] - starts
            splits = np.searchsorted(
                np.cumsum(sizes), np.arange(0, sizes.sum(), CELLS_AT_ONCE)
            )
            for chunk in map(slice, splits, [*splits[1:], None]):
                entries = concat_ranges(starts[chunk], sizes[chunk])
                cells = (
                    np.repeat(rows[chunk] * joint.shape[1], sizes[chunk])
                    + self.users[entries]
                )
                weighted_gains = (
                    np.repeat(counts[chunk], sizes[chunk]) * self.gains[entries]
                )
                joint += np.bincount(cells, weighted_gains, joint.size).reshape(
                    joint.shape
                )
        return joint

    def _classify(self, texts: pa.Array) -> pa.Array:
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = self._log_joint(texts)[has_letter]
            best[has_letter] = joint.argmax(axis=1)
            score[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])


def _count_by_language(examples: DataFrame, ngrams: NGrams) -> DataFrame:
    """Aggregate examples to ``lang, bucket, count``; an extra final bucket holds the text count."""
    num_slots = (1 << ngrams.bits) + 1

    def flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            columns = [pa.repeat(language, len(buckets)), buckets, counts[buckets]]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_slots, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in pieces(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for _, buckets, counts in ngrams.count(texts):
                        np.add.at(totals[language], buckets, counts)
                    totals[language][-1] += len(texts)
                if 8 * num_slots * len(totals) >= COUNT_BYTES:
                    yield from flush_counts(totals)
        yield from flush_counts(totals)

    partial_counts_df = examples.mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )
    return partial_counts_df.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )


def fit_language_model(
    documents: DataFrame,
    ngrams: NGrams = NGrams(),
    smoothing: float = 0.5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of every row that has a language label and at least one letter.

    Duplicate rows are counted each time, and empty input gives a model with no languages. Tasks
    shuffle only partial aggregates, so a dominant language does not cause skew.

    The model takes eight bytes per observed (language, bucket) pair, so no label affects another's
    probabilities. Its size is checked before it is collected to the driver. Above ``MODEL_BYTES``
    (by default, 256 languages that use every bucket) the fit fails instead of shrinking the model.
    """
    labelled_df = documents.select(
        make_valid_utf8(documents[lang_col].cast("string")).alias("lang"),
        make_valid_utf8(documents[text_col].cast("string")).alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = materialize(_count_by_language(labelled_df, ngrams))
    if (size := _CELL_BYTES * counts_df.count()) > MODEL_BYTES:
        raise ValueError(
            f"the model would take {size >> 20} MB; use fewer hash bits or labels"
        )

    num_buckets = 1 << ngrams.bits
    alpha = literal(float(smoothing))
    ngram_filter = f"FILTER (WHERE bucket < {num_buckets})"
    cell = f"struct(int(bucket) AS buckets, float(log1p(count / {alpha})) AS gains)"
    by_language = counts_df.groupBy("lang").agg(
        *named_columns(
            log_prior=f"ln(sum(count) FILTER (WHERE bucket = {num_buckets}))",
            log_unseen=f"ln({alpha} / (sum(count) {ngram_filter} + {alpha} * {num_buckets}))",
            cells=f"collect_list({cell}) {ngram_filter}",
        )
    )
    model_df = by_language.select(
        "lang", "log_prior", "log_unseen", "cells.buckets", "cells.gains"
    )
    return LanguageModel.of(ngrams, model_df.toArrow())


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model as a Parquet table with one row per language."""
    settings = {name: lit(value) for name, value in asdict(model.ngrams).items()}
    with staged(spark, path) as staging_dir:
        spark.createDataFrame(model.by_language()).withColumns(settings).write.parquet(
            staging_dir
        )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model, whose predictions are identical to those of the original."""
    table = spark.read.parquet(path).toArrow()
    settings = table.select(["longest", "bits"]).slice(0, 1).to_pylist()
    return LanguageModel.of(NGrams(**settings[0]) if settings else NGrams(), table)
