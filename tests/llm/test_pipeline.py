import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SCHEMA,
    collect_checked,
    generate_text,
    with_conflicting_columns,
)
from wardlight.concurrency import run_concurrently
from wardlight.llm import queries
from wardlight.sources.literals import create_small_dataframe

QUERIES = [
    queries.token_digests,
    queries.repeated_bytes,
    queries.document_log_probabilities,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.source_mixture,
    queries.document_languages,
    corpus_pipeline.run,
]


def stage_outputs(spark, documents, data_dir) -> list:
    documents.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_empty_tables_return_no_rows(spark, empty_folder):
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, empty_folder).collect(), QUERIES
        )
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 300) for _ in range(20)]
    passage = generate_text(rng, 60)
    prefix = generate_text(rng, 300)
    texts = [
        *clean_texts,
        None,
        "12 34",
        clean_texts[0],
        clean_texts[1].upper(),
        f"{passage}{generate_text(rng, 300)}",
        f"{prefix}{passage}",
    ]
    rows = [
        (doc_id, text, "en", f"source {doc_id % 2}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    filtered, doc_deduped, substring_deduped, mixed, encoded = (
        stage_df.collect()
        for stage_df in stage_outputs(
            spark, create_small_dataframe(spark, rows, SCHEMA), tmp_path
        )
    )
    assert sorted(filtered) == rows[:20] + rows[22:]
    assert sorted(doc_deduped) == rows[:20] + rows[24:]
    assert sorted(substring_deduped) == [
        *rows[:20],
        rows[24],
        (25, prefix, "en", "source 1", len(prefix)),
    ]
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    assert len(mixed) == pytest.approx(1.5 * len(substring_deduped), abs=2)
    assert sorted((row.doc_id, row.text) for row in encoded) == sorted(
        row[:2] for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, documents, tmp_path
):
    extra_columns = (
        "score",
        "lang_pred",
        "fingerprint",
        "kept",
        "size",
        "position",
        "has_text",
        "other_2",
        "decoded",
    )
    documents = with_conflicting_columns(documents, *extra_columns)
    *intermediate_dfs, final_df = stage_outputs(spark, documents, tmp_path)
    assert all(stage_df.dtypes == documents.dtypes for stage_df in intermediate_dfs)
    assert set(collect_checked(final_df, *extra_columns)) == {
        ("mine",) * len(extra_columns)
    }
