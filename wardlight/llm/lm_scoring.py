"""Score documents by their probability under a subword unigram model and a word unigram baseline."""

from dataclasses import dataclass
from itertools import accumulate
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import to_list_array, lengths_to_offsets
from wardlight.llm.blocks import Columns, add_columns
from wardlight.llm.inputs import tokenizer_file
from wardlight.llm.lattice import Vocabulary, load_vocabulary
from wardlight.llm.piece_models import (
    TOKEN_BLOCK_SIZE,
    PieceModels,
    count_tokens,
    fit_piece_models,
    tokenize,
)
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize_and_clean_shuffle

_SMOOTHING = 0.5
_COMMON_TOKEN_BYTES = 32
_ROW, _RARE = "_wardlight_row", "_wardlight_rare"


@dataclass(frozen=True)
class LanguageModel:
    pieces: PieceModels
    token_counts: DataFrame
    """The count of every training token. Kept as a DataFrame because it grows with the corpus."""
    total_tokens: int
    distinct_tokens: int


def fit_language_model(
    training_df: DataFrame, vocabulary: Vocabulary | None = None, passes: int = 2
) -> LanguageModel:
    """Count the tokens in `training_df` and fit the vocabulary's scores to them with `passes` EM iterations.

    Tokens are the ASCII-lowercased words plus one end token per row, including null texts and duplicate
    rows. With zero passes or an empty input, the model keeps the vocabulary's original scores.
    """
    vocabulary = vocabulary or load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    counts = materialize_and_clean_shuffle(
        count_tokens(training_df.select(F.lit("").alias("label"), "text"))
    )
    n_total, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return LanguageModel(
        fit_piece_models(counts, [""], vocabulary, passes),
        counts.drop("label"),
        n_total or 0,
        n_distinct,
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, *, common_tokens: int = 500_000
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the text, marginalized over all segmentations with the forward
    algorithm. `base_score` is the log10 probability under a word unigram model with add-0.5 smoothing and
    a single out-of-vocabulary entry. `n_known` counts the tokens seen in training. Counts for at most
    `common_tokens` short tokens are sent to every task and the rest are joined, so this limit does not
    affect the results.

    A null or empty text is scored as just the end token, and long texts are not truncated. Rows are scored
    independently, so null and duplicate ids are allowed. An empty input returns no rows. Existing columns
    with the same names as the output columns are overwritten.
    """
    is_common = _is_common(model.token_counts, common_tokens)
    common_counts = model.token_counts.filter(is_common).toArrow()
    common_vocab = common_counts["token"].combine_chunks().cast(pa.large_binary())
    piece_models = model.pieces
    log_ratios = np.append(
        np.log10(common_counts["count"].to_numpy() / _SMOOTHING + 1), 0.0
    )
    oov_log_prob = log10(
        _SMOOTHING / (model.total_tokens + _SMOOTHING * (model.distinct_tokens + 1))
    )

    def score_block(block: pa.RecordBatch) -> Columns:
        tokens = tokenize(block["text"])
        log_ratio = log_ratios[
            pc.index_in(tokens.distinct, common_vocab).fill_null(-1).to_numpy()
        ]
        n_tokens = np.diff(tokens.bounds)
        n_common = tokens.totals(log_ratio > 0)
        rare_tokens = tokens.distinct.take(
            tokens.numbers[(log_ratio == 0)[tokens.numbers]]
        )
        return (
            n_tokens,
            n_common,
            n_tokens * oov_log_prob + tokens.totals(log_ratio),
            piece_models.log_likelihoods(tokens)[:, 0] / log(10),
            to_list_array(rare_tokens, lengths_to_offsets(n_tokens - n_common)),
        )

    schema = f"n_tokens long, n_known long, base_score double, score double, {_RARE} array<binary>"
    scored = add_columns(
        documents, score_block, schema, drop=["text"], block_size=TOKEN_BLOCK_SIZE
    )
    # Materialize the row ids before using them so that a task retry cannot change them.
    scored = materialize_and_clean_shuffle(
        scored.withColumn(_ROW, F.monotonically_increasing_id())
    )
    return _correct_for_rare_tokens(scored, model.token_counts.filter(~is_common))


def _is_common(counts: DataFrame, limit: int) -> Column:
    """Return a filter for frequent short tokens, using the lowest power-of-two count that keeps at most `limit`."""
    is_short = F.length("token") <= _COMMON_TOKEN_BYTES
    log2_bucket = F.floor(F.log2("count"))
    histogram = sorted(
        counts.filter(is_short).groupBy(log2_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(n_tokens for _, n_tokens in histogram)
    return is_short & (
        log2_bucket
        >= min(
            (row[0] for row, total in zip(histogram, running_totals) if total <= limit),
            default=64,
        )
    )


def _correct_for_rare_tokens(scored: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Correct `n_known` and `base_score` for rare tokens that were initially scored as out-of-vocabulary."""
    occurrences = scored.select(_ROW, F.explode(_RARE).alias("token"))
    score_delta = F.sum(F.log10(F.col("count") / _SMOOTHING + 1))
    corrections = (
        skew_safe_join(
            occurrences, rare_counts.hint("shuffle_hash"), ["token"], "inner"
        )
        .groupBy(_ROW)
        .agg(
            F.struct(
                F.count("*").alias("n_known"), score_delta.alias("base_score")
            ).alias(_RARE)
        )
    )
    corrected_cols = {
        name: F.col(name) + F.coalesce(F.col(_RARE)[name], F.lit(0))
        for name in ("n_known", "base_score")
    }
    return (
        scored.drop(_RARE)
        .join(corrections, _ROW, "left")
        .withColumns(corrected_cols)
        .drop(_ROW, _RARE)
    )
