"""Unigram models over a fixed subword vocabulary, fitted on the full corpus by expectation-maximisation (EM).

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices and its probability is
the product of their probabilities. Fitting therefore needs only the corpus's word counts, and scoring only
a block's distinct words. The vocabulary itself never changes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import segmented_sum
from wardlight.llm.blocks import Columns, blocks, map_batches
from wardlight.llm.lattice import END_TOKEN, Vocabulary, iter_lattices
from wardlight.llm.texts import lower_ascii, dictionary_encode, split_words

TOKEN_BLOCK_SIZE = 2**23
"""Larger than other block sizes because the cost scales with the number of distinct words."""

MAX_MODELS = 512
"""Limits the size of the collected and broadcast data, which holds one value per model and piece."""


@dataclass(frozen=True)
class Tokens:
    """The dictionary-encoded, ASCII-lowercased words of a block of texts, with an `END_TOKEN` after each text."""

    distinct: pa.LargeBinaryArray
    numbers: np.ndarray
    bounds: np.ndarray

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum `token_values`, which has one entry per distinct token, over the tokens of each text."""
        return segmented_sum(token_values[self.numbers], self.bounds)


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(lower_ascii(texts))
    word_ids, distinct_words = dictionary_encode(words.values)
    return Tokens(
        pa.concat_arrays([distinct_words, pa.array([END_TOKEN], distinct_words.type)]),
        np.insert(word_ids, words.bounds[1:], len(distinct_words)),
        words.bounds + np.arange(len(words.bounds)),
    )


def count_tokens(labelled_df: DataFrame) -> DataFrame:
    """Return the `count` per `label` and `token` from rows of (`label`, `text`). Labels must not be null."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks(batches, "text", TOKEN_BLOCK_SIZE):
            for label, rows in _split_by_label(block):
                tokens = tokenize(rows["text"])
                yield pa.repeat(
                    label, len(tokens.distinct)
                ), tokens.distinct, np.bincount(tokens.numbers)

    partial_counts = map_batches(
        labelled_df.select("label", "text"),
        count_partition,
        "label string, token binary, count long",
    )
    return partial_counts.groupBy("label", "token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class PieceModels:
    vocabulary: Vocabulary
    labels: list[str]
    log_probs: np.ndarray
    """Log probabilities with shape (n_pieces, n_labels)."""

    def log_likelihoods(self, tokens: Tokens) -> np.ndarray:
        """Return each text's natural log probability, marginalized over segmentations, with one column per label."""
        lattices = iter_lattices(tokens.distinct, self.vocabulary, len(self.labels))
        marginals = np.concatenate(
            [lattice.marginals(self.log_probs) for _, lattice in lattices]
        )
        return np.stack(
            [tokens.totals(column) for column in np.ascontiguousarray(marginals.T)],
            axis=1,
        )

    def expected_counts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Run the E-step on one partition of token counts, yielding (model, piece, count) columns."""
        counts_by_model = defaultdict(lambda: np.zeros(len(self.vocabulary)))
        for batch in batches:
            for label, rows in _split_by_label(batch):
                model_id = self.labels.index(label.as_py())
                log_probs = np.ascontiguousarray(self.log_probs[:, model_id])
                for chunk, lattice in iter_lattices(rows["token"], self.vocabulary):
                    counts_by_model[model_id] += lattice.expected_counts(
                        log_probs, rows["count"][chunk].to_numpy()
                    )
        for model_id, counts in counts_by_model.items():
            (piece_ids,) = counts.nonzero()
            yield np.full(len(piece_ids), model_id), piece_ids, counts[piece_ids]


def fit_piece_models(
    token_counts: DataFrame, labels: list[str], vocabulary: Vocabulary, passes: int
) -> PieceModels:
    """Fit one model per label from the materialized output of `count_tokens`.

    With zero passes, each model keeps the vocabulary's original scores. Those scores also act as a smoothing
    prior in every pass, with a total pseudocount equal to the vocabulary size.
    """
    if len(labels) > MAX_MODELS:
        raise ValueError(f"At most {MAX_MODELS} models can be fitted together.")
    prior = np.repeat(vocabulary.prior[:, None], len(labels), axis=1)
    models = PieceModels(vocabulary, labels, np.log(prior))
    for _ in range(passes):
        partial_counts = map_batches(
            token_counts, models.expected_counts, "model int, piece int, count double"
        )
        model_ids, piece_ids, counts = (
            column.to_numpy()
            for column in partial_counts.groupBy("model", "piece")
            .sum("count")
            .toArrow()
        )
        smoothed = prior * len(vocabulary)
        smoothed[piece_ids, model_ids] += counts
        models = PieceModels(
            vocabulary, labels, np.log(smoothed / smoothed.sum(axis=0))
        )
    return models


def _split_by_label(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (label, batch.filter(pc.equal(batch["label"], label)))
        for label in batch["label"].unique()
    )
