"""Unsupervised topic clustering with spherical k-means on hashed term counts.

Each text is represented by the Pearson residuals of its term counts against the expected counts
for its language. Without this, the clusters would only reflect language or text length.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_valid_utf8, xxhash64

from stayscope.llm.arrays import to_list_array, owners
from stayscope.llm.frames import with_struct_fields
from stayscope.llm.words import Words, map_texts, iter_aligned_pieces, slice_long_text
from stayscope.operators.array_sums import sum_over_batches
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TERMS = 2048
# Maximum number of languages with their own term frequencies; rarer ones and null share a fallback.
OWN_FREQUENCIES = 255
NUM_RESTARTS = 8
MAX_ITERATIONS = 20


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_TERMS`` hashed term counts for each text in a chunk."""
    counts = np.zeros(len(texts) * NUM_TERMS, np.float32)
    for words in map(Words.segmented, slice_long_text(texts)):
        term_ids = (words.hashes() % NUM_TERMS).view(np.int64)
        np.add.at(counts, owners(words.counts) * NUM_TERMS + term_ids, np.float32(1))
    return counts.reshape(-1, NUM_TERMS)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _sum_by_group(
    vectors: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the vectors in each of ``num_groups`` groups."""
    sums = np.zeros((num_groups, NUM_TERMS), vectors.dtype)
    distinct_ids = np.unique(group_ids)
    sums[distinct_ids] = (distinct_ids[:, None] == group_ids).astype(
        vectors.dtype
    ) @ vectors
    return sums


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T).argmax(axis=1)


def spherical_k_means(vectors: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return ``k`` unit centroids from the best of several runs with k-means++ initialisation."""
    rng = np.random.default_rng(seed)

    def fit_once() -> np.ndarray:
        centroids = vectors[:0]
        for _ in range(k):
            distances = 1.001 - (vectors @ centroids.T).max(axis=1, initial=-1).astype(
                float
            )
            centroids = np.vstack(
                [
                    centroids,
                    vectors[rng.choice(len(distances), p=distances / distances.sum())],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            centroids = _l2_normalise(
                _sum_by_group(vectors, _nearest_centroids(vectors, centroids), k)
            )
        return centroids

    runs = (fit_once() for _ in range(NUM_RESTARTS))
    return max(runs, key=lambda centroids: (vectors @ centroids.T).max(axis=1).sum())


@dataclass(frozen=True)
class TopicModel:
    """Per-language term ``frequencies`` (fallback row last) and unit centroids (``centres``)."""

    languages: pa.Array
    frequencies: np.ndarray
    centres: np.ndarray

    def _language_rows(self, languages: pa.Array) -> np.ndarray:
        return (
            pc.index_in(languages, self.languages)
            .fill_null(len(self.languages))
            .to_numpy()
        )

    def _residuals(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Return L2-normalised Pearson residuals per text, or zeros for a text with no words."""
        counts = _term_counts(texts)
        expected_freqs = self.frequencies[self._language_rows(languages)]
        return _l2_normalise(
            (counts - counts.sum(axis=1, keepdims=True) * expected_freqs)
            / np.sqrt(expected_freqs)
        )

    def with_frequencies(self, corpus: DataFrame) -> "TopicModel":
        """Return a copy with term frequencies from the full ``corpus`` (``text``, ``lang``)."""
        num_languages = len(self.frequencies)

        def count_terms(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                _sum_by_group(
                    _term_counts(texts), self._language_rows(languages), num_languages
                )
                for texts, languages in iter_aligned_pieces(*batch.columns)
            )

        counts = 1 + sum_over_batches(corpus, count_terms, self.frequencies.shape)
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        return replace(self, frequencies=frequencies.astype(np.float32))

    def started_on(self, sample: DataFrame, seed: int) -> "TopicModel":
        """Return a copy with centroids initialised on a small ``sample`` of ``text, lang, rank``."""

        def vectorise(texts: pa.Array, languages: pa.Array) -> pa.Array:
            return to_list_array(
                self._residuals(texts, languages).ravel(),
                np.full(len(texts), NUM_TERMS),
            )

        vector = map_texts(
            vectorise, "array<float>", sample["text"], sample["lang"]
        ).alias("vector")
        sample_table = sample.select("rank", vector).toArrow().sort_by("rank")
        vectors = (
            pc.list_flatten(sample_table["vector"]).to_numpy().reshape(-1, NUM_TERMS)
        )
        if not len(vectors):
            return self
        return replace(
            self, centres=spherical_k_means(vectors, len(self.centres), seed)
        )

    def refined_on(self, corpus: DataFrame) -> "TopicModel":
        """Return a copy with each centroid updated to the mean direction of its assigned texts."""

        def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
            residuals = (
                self._residuals(*chunk) for chunk in iter_aligned_pieces(*batch.columns)
            )
            return sum(
                _sum_by_group(r, _nearest_centroids(r, self.centres), len(self.centres))
                for r in residuals
            )

        sums = sum_over_batches(corpus, sum_by_cluster, self.centres.shape)
        return replace(self, centres=_l2_normalise(sums).astype(np.float32))

    def label(
        self, documents: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Add ``topic`` and ``n_tokens`` (the whitespace-delimited word count) columns.

        The topic is null for texts that are null or contain no letter or digit. Ties go to the
        lowest topic index. Existing columns with these names are overwritten. Long texts are
        processed in slices, using twice their size in memory. No shuffle is required.
        """

        def assign_topics(texts: pa.Array, languages: pa.Array) -> pa.Array:
            residuals = self._residuals(texts, languages)
            cluster_ids = _nearest_centroids(residuals, self.centres).astype(np.int32)
            token_counts = sum(
                Words.verbatim(part).counts for part in slice_long_text(texts)
            )
            topics = pa.array(cluster_ids, mask=~residuals.any(axis=1))
            return pa.StructArray.from_arrays(
                [token_counts, topics], ["n_tokens", "topic"]
            )

        language = make_valid_utf8(documents[lang_col].cast("string"))
        fields = map_texts(
            assign_topics, "n_tokens long, topic int", documents[text_col], language
        )
        return with_struct_fields(documents, fields)


def _sample_texts(corpus: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the ``sample_size`` distinct texts with words that have the lowest hash ``rank``."""
    with_words_df = corpus.filter(col("text").rlike(r"[\p{L}\p{N}]"))
    ranked_df = with_words_df.withColumn("rank", xxhash64(lit(seed), "text", "lang"))
    lowest_ranks_df = (
        ranked_df.select("rank").distinct().orderBy("rank").limit(sample_size)
    )
    return ranked_df.filter(
        col("rank") <= lit(lowest_ranks_df.agg(F.max("rank")).first()[0])
    ).distinct()


def fit_topics(
    documents: DataFrame,
    topics: int = 8,
    start_texts: int = 2000,
    passes: int = 1,
    seed: int = 42,
    text_col: str = "text",
    lang_col: str = "lang",
) -> TopicModel:
    """Fit a topic model with ``topics`` clusters on materialized ``documents``.

    Term frequencies are computed over all documents. Centroids are initialised on at most
    ``start_texts`` distinct texts, then refined for ``passes`` iterations over all documents,
    counting every duplicate row. Input without any words gives a model with a single topic.
    """
    if topics < 1 or start_texts < 1:
        raise ValueError("topics and start_texts must be positive")
    columns = (
        make_valid_utf8(documents[name].cast("string")) for name in (text_col, lang_col)
    )
    corpus = documents.select(*columns).toDF("text", "lang")
    lang_counts_df = (
        corpus.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
    )
    languages = pa.array(
        [row.lang for row in lang_counts_df.take(OWN_FREQUENCIES)], pa.string()
    )
    zero_matrices = (
        np.zeros((num_rows, NUM_TERMS), np.float32)
        for num_rows in (len(languages) + 1, topics)
    )

    model = TopicModel(languages, *zero_matrices).with_frequencies(corpus)
    model = model.started_on(_sample_texts(corpus, start_texts, seed), seed)
    for _ in range(passes):
        model = model.refined_on(corpus)
    return model
