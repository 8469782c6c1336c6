import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import collect_checked, make_corpus, with_conflicting_columns
from wardlight.definitions import definition
from wardlight.llm import substring_dedup
from wardlight.llm.queries import repeated_passages
from wardlight.llm.suffix_automaton import build_automaton, matching_statistics
from wardlight.llm.texts import split_words


def letters(rng: random.Random, max_words: int) -> str:
    return " ".join(rng.choices("abc", [5, 5, 1], k=rng.randint(1, max_words)))


def test_matching_statistics_only_match_earlier_passages():
    rng = random.Random(0)
    passages, texts = ([letters(rng, 25) for _ in range(40)] for _ in range(2))
    texts += ["unknown a b", *passages]
    passage_doc_ids, query_doc_ids = (
        np.array(rng.choices(range(12), k=len(group))) for group in (passages, texts)
    )
    expected = []
    for text, doc_id in zip(texts, query_doc_ids):
        earlier_passages, words = (
            "|".join(np.array(passages)[passage_doc_ids < doc_id]),
            text.split(),
        )
        for end in range(1, len(words) + 1):
            expected.append(
                max(
                    size
                    for size in range(end + 1)
                    if " ".join(words[end - size : end]) in earlier_passages
                )
            )
    automaton = build_automaton(pa.array(passages), passage_doc_ids)
    assert (
        matching_statistics(
            automaton, split_words(pa.array(texts)), query_doc_ids
        ).tolist()
        == expected
    )


def test_edge_case_documents_match_reference_sql(spark, odd_folder):
    assert_matches_sql(
        repeated_passages(spark, odd_folder),
        definition("repeated_passages"),
        odd_folder,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 100_000])
def test_results_are_independent_of_partitioning_and_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "_STRETCHES_PER_TASK", 10)
    rng = random.Random(1)
    texts = [letters(rng, 90) for _ in range(50)]
    texts += texts[:1] * 30
    seen, expected = set(), []
    for doc_id, words in enumerate(map(str.split, texts)):
        ngrams = [tuple(words[start : start + 10]) for start in range(len(words) - 9)]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(10)
        }
        removal_mask = "".join(
            "x" if index in removed_indices else "-" for index in range(len(words))
        )
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer("x+", removal_mask)
        ]
        expected.append(
            (
                doc_id,
                spans,
                " ".join(
                    word
                    for index, word in enumerate(words)
                    if index not in removed_indices
                ),
            )
        )
        seen.update(ngrams)
    cleaned_df = substring_dedup.remove_repeated_passages(
        with_conflicting_columns(make_corpus(spark, texts), "kept", "n_words"),
        10,
        shard_passages=8,
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        collect_checked(cleaned_df, "doc_id", "removed_spans", "kept"), expected
    )
