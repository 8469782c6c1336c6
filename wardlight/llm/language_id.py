"""Language identification using per-language unigram subword models, marginalized over all segmentations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.blocks import Columns, add_columns
from wardlight.llm.inputs import tokenizer_file
from wardlight.llm.lattice import END_TOKEN, Vocabulary, load_vocabulary
from wardlight.llm.piece_models import (
    MAX_MODELS,
    TOKEN_BLOCK_SIZE,
    PieceModels,
    count_tokens,
    fit_piece_models,
    tokenize,
)
from wardlight.operators.lineage import temporary_table

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    pieces: PieceModels
    documents: np.ndarray
    """Number of training documents per language, used as the class prior."""

    @property
    def languages(self) -> list[str]:
        return self.pieces.labels

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most probable language and its posterior probability for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        log_joint = self.pieces.log_likelihoods(tokenize(texts)) + np.log(
            self.documents
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(
            texts.cast(pa.large_string()), r"\p{L}"
        ).fill_null(False)
        predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, posterior, 0.0
        )


def fit_language_identifier(
    training_df: DataFrame,
    vocabulary: Vocabulary | None = None,
    num_iterations: int = 2,
) -> LanguageIdentifier:
    """Fit per-language piece probabilities with `num_iterations` of EM over all rows with a non-null `lang`."""
    vocabulary = vocabulary or load_vocabulary(
        tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    labeled_df = training_df.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).filter("label IS NOT NULL")
    with temporary_table(count_tokens(labeled_df)) as counts_df:
        doc_counts = dict(
            counts_df.filter(F.col("token") == END_TOKEN)
            .select("label", "count")
            .orderBy("label")
            .take(MAX_MODELS + 1)
        )
        return LanguageIdentifier(
            fit_piece_models(counts_df, list(doc_counts), vocabulary, num_iterations),
            np.array([*doc_counts.values()]),
        )


def identify_languages(
    documents_df: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add the predicted language `lang_pred` and its posterior probability `score`, using only the full text.

    Text that is null, empty or has no letters is labeled `und` with score 0, as is all text if the model has
    no languages. Ties go to the first language in code point order. Rows are classified independently, so
    null or duplicate ids have no effect. Empty input returns no rows. Existing columns with the same names
    as the outputs are overwritten.
    """
    schema = "lang_pred string, score double"
    return add_columns(
        documents_df,
        lambda block: identifier.predict(block["text"]),
        schema,
        block_size=TOKEN_BLOCK_SIZE,
    )
