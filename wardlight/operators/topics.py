"""A polylingual topic model for documents with words from several vocabularies (based on Mimno et al., 2009).

Each document has one topic mixture, and each topic has one word distribution per vocabulary. A word's
vocabulary therefore carries no information about its topic, and documents that use several vocabularies
align the topics across them. A standard topic model would waste its topics on separating vocabularies.

A word is a 64-bit hash whose lowest two bits identify its vocabulary. The model is a table of `word` and
`weights` and can be any size: each block of documents receives only the model rows for its own words.
"""

import sys
from collections.abc import Callable
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_VOCABULARIES = 4

_BLOCK_WORDS = 200_000
_CANDIDATES_AT_ONCE = 20_000
_MIX_PRIOR = 0.01
_WORD_PRIOR = 0.001
_CHANCE_SIGHTINGS = 20
_MIXTURE_TOLERANCE = 0.01


class Corpus:
    """Documents with an integer `key` and an array of distinct `words`, stored in blocks of bounded size."""

    def __init__(self, documents: DataFrame):
        documents = materialize(documents.filter(F.size("words") > 0))
        self.size = documents.agg(F.sum(F.size("words"))).first()[0] or 0
        num_blocks = max(
            ceil(self.size / _BLOCK_WORDS),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        self.documents = documents.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
        )
        self.uses = materialize(
            self.documents.select("block", F.explode("words").alias("word"))
            .groupBy(1, 2)
            .count()
        )

    def per_block(
        self,
        model: DataFrame,
        func: Callable[["_Block"], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Apply `func` to each block and the `model` rows for its words, returning rows of `key` and `weights`."""

        def process_block(documents: pa.Table, model_rows: pa.Table) -> pa.Table:
            keys, values = func(_Block(documents, model_rows.sort_by("word")))
            offsets = pa.array(np.arange(len(keys) + 1) * values.shape[1], pa.int32())
            return pa.table(
                {
                    "key": keys,
                    "weights": pa.ListArray.from_arrays(offsets, values.ravel()),
                }
            )

        model_by_block = skew_safe_join(
            self.uses.select("block", "word"), model, ["word"]
        ).groupBy("block")
        return (
            self.documents.groupBy("block")
            .cogroup(model_by_block)
            .applyInArrow(process_block, "key long, weights array<double>")
        )


def fit_topics(corpus: Corpus, num_topics: int, tolerance: float) -> DataFrame:
    """Run expectation maximisation until an iteration improves the log-likelihood by at most `tolerance` per word."""

    def compute_expected_counts(block: _Block) -> tuple[np.ndarray, np.ndarray]:
        joint = block.weights * block.for_each_word(block.mixes())
        likelihood = joint.sum(axis=1, keepdims=True)
        return block.distinct, block.per_word(
            np.hstack([joint / likelihood, np.log(likelihood)])
        )

    (model, _), log_likelihood, prev_log_likelihood = (
        _normalize_counts(_initialize_topic_counts(corpus, num_topics), num_topics),
        -inf,
        None,
    )
    while (
        prev_log_likelihood is None
        or log_likelihood - prev_log_likelihood > tolerance * corpus.size
    ):
        counts = _sum_word_weights(
            corpus.per_block(model, compute_expected_counts), num_topics + 1
        )
        prev_log_likelihood, (model, log_likelihood) = (
            log_likelihood,
            _normalize_counts(counts, num_topics),
        )
    return model


def infer_topic_mixtures(corpus: Corpus, model: DataFrame) -> DataFrame:
    """Return each document's `key` and `mix` (topic proportions summing to 1). `model` must contain every word."""
    return corpus.per_block(model, lambda block: (block.keys, block.mixes())).toDF(
        "key", "mix"
    )


def vocabulary_id(word_column: str) -> Column:
    return F.pmod(word_column, F.lit(NUM_VOCABULARIES)).cast("int")


class _Block:
    def __init__(self, documents: pa.Table, model_rows: pa.Table):
        words = documents["words"].combine_chunks()
        self.keys = documents["key"].to_numpy()
        self.lengths = words.value_lengths().to_numpy()
        self.distinct = model_rows["word"].to_numpy()
        self.numbers = self.distinct.searchsorted(words.flatten().to_numpy())
        self.weights = _as_matrix(model_rows)[self.numbers]

    def for_each_word(self, document_values: np.ndarray) -> np.ndarray:
        return document_values.repeat(self.lengths, axis=0)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(self.numbers, column) for column in values.T]
        )

    def mixes(self) -> np.ndarray:
        """Infer each document's topic mixture, iterating until no topic's expected count changes by more than 0.01."""
        mixtures = np.ones((len(self.keys), self.weights.shape[1]))
        active_docs = np.arange(len(self.keys))
        lengths = self.lengths
        weights = self.weights
        while len(active_docs):
            joint = weights * mixtures[active_docs].repeat(lengths, axis=0)
            updated = (
                _sum_per_document(joint / joint.sum(axis=1, keepdims=True), lengths)
                + _MIX_PRIOR
            )
            unconverged = (
                np.abs(updated - mixtures[active_docs]).max(axis=1) > _MIXTURE_TOLERANCE
            )
            mixtures[active_docs] = updated
            active_docs, lengths, weights = (
                active_docs[unconverged],
                lengths[unconverged],
                weights[unconverged.repeat(lengths)],
            )
        return mixtures / mixtures.sum(axis=1, keepdims=True)


def _initialize_topic_counts(corpus: Corpus, num_topics: int) -> DataFrame:
    """Initialize each topic from the co-occurrences of one anchor word (Arora et al., 2013).

    Co-occurrences align the vocabularies from the start, whereas random initialization often gets stuck
    pairing unrelated word distributions. Every word is a candidate, represented by a random projection of
    its co-occurrences. These are scaled as in correspondence analysis, so a tight cluster of rare words
    scores as highly as one of common words.
    """

    def project_cooccurrences(block: _Block) -> tuple[np.ndarray, np.ndarray]:
        words = block.distinct[block.numbers]
        projections = []
        word_vectors = (
            np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)[
                :, 16:
            ]
            - 0.5
        ) * block.weights
        for vocabulary in range(NUM_VOCABULARIES):
            vocab_vectors = (
                word_vectors * (words % NUM_VOCABULARIES == vocabulary)[:, None]
            )
            # Give a word half weight in its own context; otherwise words in a small cluster would not be similar.
            context_vectors = (
                block.for_each_word(_sum_per_document(vocab_vectors, block.lengths))
                - vocab_vectors / 2
            )
            projections.append(
                block.per_word(
                    context_vectors
                    * block.weights
                    / block.for_each_word(block.lengths[:, None])
                )
            )
        return block.distinct, np.hstack(projections)

    def select_bucket_anchors(bucket: pa.Table) -> pa.Table:
        return _select_anchor_words(bucket.sort_by("word"), num_topics)

    frequencies = materialize(
        corpus.uses.groupBy("word").agg(F.sum("count").alias("count"))
    )
    scaling_weights = frequencies.select(
        "word",
        F.array(F.pow(F.col("count") + _CHANCE_SIGHTINGS, -0.5)).alias("weights"),
    )
    candidates = _sum_word_weights(
        corpus.per_block(scaling_weights, project_cooccurrences), 48 * NUM_VOCABULARIES
    )
    num_buckets = max(ceil(frequencies.count() / _CANDIDATES_AT_ONCE), 1)
    while num_buckets:
        candidates = candidates.withColumn(
            "heat", F.pmod(F.xxhash64("word", F.lit(num_buckets)), F.lit(num_buckets))
        )
        candidates = candidates.groupBy("heat").applyInArrow(
            select_bucket_anchors, "word long, weights array<double>, heat long"
        )
        num_buckets = min(
            ceil(num_buckets * num_topics / _CANDIDATES_AT_ONCE), num_buckets - 1
        )
    anchors = sorted(word for (word,) in candidates.select("word").collect())

    anchor_flags = [F.array_contains("words", anchor) for anchor in anchors] + [
        F.lit(False)
    ] * (num_topics - len(anchors))
    flagged_docs = corpus.documents.withColumn(
        "weights", F.array(*anchor_flags).cast("array<double>")
    )
    cooccurrences = _sum_word_weights(
        flagged_docs.select(F.explode("words").alias("key"), "weights"), num_topics
    ).join(frequencies, "word")
    return cooccurrences.select(
        "word",
        F.transform(
            "weights", lambda pair_count: pair_count**2 / F.col("count")
        ).alias("weights"),
    )


def _select_anchor_words(candidates: pa.Table, num_anchors: int) -> pa.Table:
    """Greedily select the words with the largest residual after projecting out earlier anchors in each vocabulary."""
    residuals = _as_matrix(candidates).reshape(len(candidates), NUM_VOCABULARIES, -1)
    selected = []
    for _ in range(min(num_anchors, len(candidates))):
        squared_norms = (residuals**2).sum(axis=(1, 2))
        squared_norms[selected] = -1
        selected.append(squared_norms.argmax())
        basis = residuals[selected[-1]]
        basis = basis / np.maximum(np.linalg.norm(basis, axis=1, keepdims=True), 1e-12)
        residuals = residuals - (residuals * basis).sum(axis=2, keepdims=True) * basis
    return candidates.take(selected)


def _sum_word_weights(df: DataFrame, vector_size: int) -> DataFrame:
    sum_exprs = ", ".join(f"sum(get(weights, {index}))" for index in range(vector_size))
    return df.groupBy(F.col("key").alias("word")).agg(
        F.expr(f"array({sum_exprs})").alias("weights")
    )


def _normalize_counts(counts: DataFrame, num_topics: int) -> tuple[DataFrame, float]:
    """Return the first `num_topics` counts normalized per vocabulary, and the sum of the next element, if any."""
    counts = materialize(counts).select(
        "word", F.transform("weights", lambda n: n + _WORD_PRIOR).alias("weights")
    )
    totals = dict(
        _sum_word_weights(
            counts.withColumn("key", vocabulary_id("word")), num_topics + 1
        ).collect()
    )
    vocab_totals = F.lit(
        [
            totals.get(vocabulary, [1.0] * num_topics)[:num_topics]
            for vocabulary in range(NUM_VOCABULARIES)
        ]
    )[vocabulary_id("word")]
    probabilities = F.zip_with(
        F.slice("weights", 1, num_topics),
        vocab_totals,
        lambda count, total: count / total,
    )
    return counts.withColumn("weights", probabilities), sum(
        total[num_topics] or 0 for total in totals.values()
    )


def _sum_per_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _as_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
