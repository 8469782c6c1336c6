"""Queries that run each operator on a full table in a data directory, returning counts and digests instead of text."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import mixing
from wardlight.llm.blocks import Columns, blocks, map_batches
from wardlight.llm.bpe import encode_and_decode, load_codec
from wardlight.llm.chat import pack_prefix_trees, unpack_conversations
from wardlight.llm.inputs import in_fold, read_corpus_table
from wardlight.llm.language_id import fit_language_identifier, identify_languages
from wardlight.llm.lm_scoring import fit_language_model, score_documents
from wardlight.llm.neighbours import nearest_neighbours
from wardlight.llm.quality_rules import fit_label_model, score_quality
from wardlight.llm.quality_signals import measure_quality
from wardlight.llm.simhash import group_near_duplicates
from wardlight.llm.substring_dedup import remove_repeated_passages
from wardlight.llm.suffix_dedup import remove_repeated_bytes
from wardlight.operators.lineage import (
    materialize_and_clean_shuffle,
    repartition_if_small,
)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    encoded = encode_and_decode(_read_texts(spark, data_dir), load_codec(), packed=True)
    return encoded.select(
        "doc_id", "n_tokens", _sha256("token_ids", "ids"), _sha256("decoded")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report removals per document."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, data_dir), min_length=100)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept"),
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    documents = _read_texts(spark, data_dir).withColumn("held_out", in_fold(1))
    model = fit_language_model(documents.filter(~F.col("held_out")))
    train_tokens = F.lit(model.total_tokens).cast("long").alias("train_tokens")
    scored = score_documents(documents, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, keeping each in the first document containing it, and report removals."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), min_words=50)
    return deduplicated.select("doc_id", "n_words", _n_removed(), _sha256("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep. Very short or repetitive ones always fail; the label model classifies the rest."""
    signals_df = materialize_and_clean_shuffle(
        measure_quality(_read_texts(spark, data_dir), keep_text=False)
    )
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return score_quality(signals_df, fit_label_model(signals_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
    )


def conversation_digests(turns: DataFrame, **packing_options: int) -> DataFrame:
    """Pack conversations into prefix trees, unpack them, and compute digests of the turns and loss text.

    A digest must be computed sequentially, so the parts of a very large conversation are hashed in order.
    """
    codec = load_codec(special_tokens=False)
    trees = pack_prefix_trees(turns, codec, **packing_options)
    unsplit_df, parts_df = (
        unpack_conversations(trees.filter(condition), codec).selectExpr(
            "conv_id",
            "earlier_tokens",
            "bigint(size(turns)) AS n_turns",
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS turns",
            "bigint(length(loss_text)) AS loss_chars",
            "loss_text",
            "bigint(length(formatted)) AS formatted_chars",
        )
        for condition in ("earlier_tokens IS NULL", "earlier_tokens IS NOT NULL")
    )
    digests = unsplit_df.select(
        "conv_id",
        "n_turns",
        _sha256("turns"),
        "loss_chars",
        _sha256("loss_text", "loss"),
        "formatted_chars",
    )
    sorted_parts = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "earlier_tokens"
    )
    return digests.union(
        map_batches(
            sorted_parts, _digest_parts, ", ".join(map(" ".join, digests.dtypes))
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3, keep_text=False
    )
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def build_standard_curriculum(doc_sizes: DataFrame) -> DataFrame:
    """Build a mixing plan for 150% of the corpus, with round-robin weights 3, 1, 2 and at most two epochs per source.

    Every source starts at the mean weight and reaches its assigned weight halfway through, so higher-weighted
    sources are sampled more as training progresses.
    """
    weighted = mixing.cycle_weights(mixing.source_sizes(doc_sizes), [3.0, 1.0, 2.0])
    targets = mixing.set_targets(weighted, budget=1.5, max_epochs=2)
    return targets.withColumn(
        "schedule", F.expr("array(2, weight, weight * weight / 2)")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard curriculum samples from each document, ordered by first position."""
    doc_sizes = mixing.measure_documents(
        repartition_if_small(
            read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
        )
    )
    doc_sizes = materialize_and_clean_shuffle(doc_sizes.drop("text"))
    scheduled = mixing.assign_positions(doc_sizes, build_standard_curriculum(doc_sizes))
    return scheduled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.get("positions", 0).alias("first_position"),
        F.get("positions", 1).alias("second_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    identifier = fit_language_identifier(
        repartition_if_small(read_corpus_table(spark, data_dir).filter(~in_fold(0)))
    )
    predictions = identify_languages(_read_texts(spark, data_dir), identifier)
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir).select(
            "doc_id", F.col("text").cast("string")
        )
    )


def _sha256(column: str | Column, prefix: str | None = None) -> Column:
    return F.sha2(column, 256).alias(f"{prefix or column}_sha256")


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for block in blocks(batches, "turns") for row in block.to_pylist())
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield [conv_id], [n_turns], [turns_hash.hexdigest()], [loss_chars], [
            loss_hash.hexdigest()
        ], [formatted_chars]


def _n_removed() -> Column:
    return F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    ).alias("n_removed")
