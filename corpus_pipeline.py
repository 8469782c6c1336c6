"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. Its output is written to Parquet and
read back as the next stage's input, so losing an executor recomputes at most one stage. All stages but the
last preserve their input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.bpe import encode_and_decode, load_codec
from wardlight.llm.inputs import read_corpus_table
from wardlight.llm.language_id import (
    UNDETERMINED,
    fit_language_identifier,
    identify_languages,
)
from wardlight.llm.mixing import assign_positions, measure_documents, training_order
from wardlight.llm.queries import build_standard_curriculum
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.llm.suffix_dedup import remove_repeated_bytes
from wardlight.operators.lineage import repartition_if_small
from wardlight.sources.folders import escape_glob, create_scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE`.

    The language identifier is trained on `lang`, which is left unchanged. If no language can be learned,
    only the check for letters applies.
    """
    identifier = fit_language_identifier(repartition_if_small(docs))
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_alias_passthrough_columns(docs), identifier)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_column_names(predictions_df.filter(is_confident), docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null and empty texts form a single group."""
    return _restore_column_names(
        drop_near_duplicates(
            _alias_passthrough_columns(docs), shingle_words=3, max_distance=3
        ),
        docs,
    )


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 100-byte substrings, respecting character boundaries.

    Documents emptied by the removal are dropped, and `n_chars` is recomputed for modified texts. All other
    rows, including those with null or empty text, are unchanged.
    """
    is_modified = F.size("removed_spans") > 0
    flagged_df = _alias_passthrough_columns(docs).withColumn(
        "has_text", F.col("text").isNotNull()
    )
    cleaned_df = remove_repeated_bytes(
        flagged_df, min_length=100, whole_characters=True
    )
    cleaned_df = cleaned_df.filter(~is_modified | (F.length("kept") > 0))
    cleaned_df = cleaned_df.withColumn(
        "text", F.when(F.col("has_text"), F.col("kept").cast("string"))
    )
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return _restore_column_names(cleaned_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the standard curriculum and return them in training order.

    Each document appears at most twice. Documents with no words are dropped.
    """
    measured_df = measure_documents(_alias_passthrough_columns(docs))
    return _restore_column_names(
        training_order(
            assign_positions(measured_df, build_standard_curriculum(measured_df))
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `n_tokens` and `token_ids`, and replace `text` with the decoded tokens (empty for null text)."""
    docs = docs.drop("n_tokens", "token_ids")
    encoded_df = encode_and_decode(
        _alias_passthrough_columns(docs), load_codec()
    ).withColumnRenamed("decoded", "text")
    return _restore_column_names(encoded_df, docs, "n_tokens", "token_ids")


STAGES = [
    ("language_id", filter_by_language_score),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_substrings),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes a new directory under `output_dir`, which defaults to a scratch directory shared by
    all executors. Reading the `mix_sources` output in filename order gives the training order.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


def _internal_column_names(docs: DataFrame) -> list[str]:
    operator_columns = ("doc_id", "text", "source", "n_chars")
    return [
        name if name in operator_columns else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias the columns that no operator reads so that output columns cannot overwrite them."""
    return repartition_if_small(docs.toDF(*_internal_column_names(docs)))


def _restore_column_names(
    df: DataFrame, docs: DataFrame, *added_columns: str
) -> DataFrame:
    return df.select(*_internal_column_names(docs), *added_columns).toDF(
        *docs.columns, *added_columns
    )
