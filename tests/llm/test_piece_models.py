"""Tests for the segmentation lattice and the operators built on it: language-model scoring and language ID."""

import random
from collections import Counter
from collections.abc import Iterator
from math import log, log10, prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_checked,
    make_corpus,
    lowercase_ascii,
    with_conflicting_columns,
    extract_words,
)
from wardlight.llm.inputs import read_corpus_table
from wardlight.llm.language_id import fit_language_identifier, identify_languages
from wardlight.llm.lattice import END_TOKEN, Lattice, Vocabulary
from wardlight.llm.lm_scoring import fit_language_model, score_documents
from wardlight.llm.queries import document_languages, document_log_probabilities
from wardlight.sources.literals import create_small_dataframe

TINY_VOCABULARY = Vocabulary(
    {
        b"a": -1.0,
        b"b": -2.0,
        b" a": -1.5,
        b"ab": -2.5,
        b"aa": -3.0,
        b" aba": -2.0,
        b"bab": -4.0,
    }
)


def segmentations(
    text: bytes, piece_probs: dict[bytes, float]
) -> Iterator[list[bytes]]:
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        if text[:size] in piece_probs:
            yield from (
                [text[:size], *rest] for rest in segmentations(text[size:], piece_probs)
            )


def probability(text: bytes, piece_probs: dict[bytes, float]) -> float:
    return sum(
        prod(map(piece_probs.get, segmentation))
        for segmentation in segmentations(text, piece_probs)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = random.Random(0)
    piece_probs = dict(zip(TINY_VOCABULARY.pieces.to_pylist(), TINY_VOCABULARY.prior))
    words = [bytes(rng.choices(b"aab\xff", k=rng.randint(1, 9))) for _ in range(60)] + [
        END_TOKEN
    ]
    prefixed_words = [word if word == END_TOKEN else b" " + word for word in words]
    lattice = Lattice(pa.array(words), TINY_VOCABULARY)
    counts = np.arange(len(words))
    piece_counts = Counter()
    for text, count in zip(prefixed_words, counts):
        for segmentation in segmentations(text, piece_probs):
            for piece in segmentation:
                piece_counts[piece] += (
                    count
                    * prod(map(piece_probs.get, segmentation))
                    / probability(text, piece_probs)
                )
    assert lattice.marginals(np.log(TINY_VOCABULARY.prior)) == pytest.approx(
        [log(probability(text, piece_probs)) for text in prefixed_words]
    )
    assert lattice.expected_counts(
        np.log(TINY_VOCABULARY.prior), counts
    ) == pytest.approx([piece_counts[piece] for piece in piece_probs])


def test_long_word_does_not_underflow():
    log_probs = dict(
        zip(TINY_VOCABULARY.pieces.to_pylist(), np.log(TINY_VOCABULARY.prior))
    )
    (actual,) = Lattice(pa.array([b"b" * 50_000]), TINY_VOCABULARY).marginals(
        np.log(TINY_VOCABULARY.prior)
    )
    assert actual == pytest.approx(log_probs[b" "] + 50_000 * log_probs[b"b"])


def test_scores_match_full_text_marginals_including_rare_words(spark):
    texts = ["Aba ab\tab", "bab aa ab", "", None, "b"]
    model = fit_language_model(make_corpus(spark, texts[:4]), TINY_VOCABULARY)
    piece_probs = dict(
        zip(TINY_VOCABULARY.pieces.to_pylist(), np.exp(model.pieces.log_probs[:, 0]))
    )
    assert sum(piece_probs.values()) == pytest.approx(1)
    counts = Counter({"aba": 1, "ab": 3, "bab": 1, "aa": 1, "\n": 4})
    expected = []
    for doc_id, words in enumerate(
        extract_words(lowercase_ascii(text)) for text in texts
    ):
        base_score = sum(log10((counts[token] + 0.5) / 13) for token in [*words, "\n"])
        expected.append(
            (
                doc_id,
                base_score,
                log10(
                    probability(
                        "".join(f" {w}" for w in words).encode() + END_TOKEN,
                        piece_probs,
                    )
                ),
            )
        )
    scored_df = score_documents(
        with_conflicting_columns(make_corpus(spark, texts), "score", "n_known"),
        model,
        common_tokens=1,
    )
    assert_same_rows(
        collect_checked(scored_df, "doc_id", "base_score", "score"), expected
    )


def test_baseline_matches_reference_unigram_model(spark, odd_folder, rows):
    held_out_mask = [
        row[0] is not None and crc32(str(row[0]).encode()) % 5 == 1 for row in rows
    ]
    tokens_per_doc = [[*extract_words(lowercase_ascii(row[1])), "\n"] for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokens_per_doc, held_out_mask)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for row, held_out, tokens in zip(rows, held_out_mask, tokens_per_doc):
        base_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        expected.append(
            (
                row[0],
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                base_score,
            )
        )
    assert_same_rows(
        document_log_probabilities(spark, odd_folder).drop("score"), expected
    )


def test_training_improves_held_out_likelihood(spark, typical):
    documents = read_corpus_table(spark, typical)
    models = (
        fit_language_model(documents.where("doc_id < 800"), passes=passes)
        for passes in (0, 2)
    )
    held_out_df = documents.where("doc_id >= 800")
    initial_score, trained_score = (
        score_documents(held_out_df, model).toPandas().score.sum() for model in models
    )
    assert 0.7 * initial_score < trained_score < 0


def test_identifies_languages_of_held_out_documents(spark, typical):
    predictions_pdf = (
        document_languages(spark, typical)
        .join(read_corpus_table(spark, typical), "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(held_out_pdf) > 150
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97
    )
    assert predictions_pdf.score.between(0, 1).all()


def test_only_texts_without_letters_are_undetermined(documents):
    predictions_df = identify_languages(
        with_conflicting_columns(documents, "score", "lang_pred"),
        fit_language_identifier(documents),
    )
    for text, lang, predicted, score in collect_checked(
        predictions_df, "text", "lang", "lang_pred", "score"
    ):
        assert (
            (predicted == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
        assert lang in (None, predicted)


@pytest.mark.parametrize(
    ("labels", "expected"), [(["y", "x"], ("x", 0.5)), ([None], ("und", 0.0))]
)
def test_language_id_handles_ties_and_missing_labels(spark, labels, expected):
    training_df = create_small_dataframe(
        spark, [("ab", label) for label in labels], "text string, lang string"
    )
    predictions_df = identify_languages(
        make_corpus(spark, ["ba"]),
        fit_language_identifier(training_df, TINY_VOCABULARY),
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [expected])
