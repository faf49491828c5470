"""Tests for language model token counts, probability normalisation and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from epilake.llm import language_model
from epilake.llm.language_model import ModelSettings, train_language_model
from epilake.llm.log_bilinear import Contexts
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    make_document_rows,
    random_text,
    words_of,
)
from tests.rows import collect_tuples

SMALL_MODEL_SETTINGS = ModelSettings(
    symbols=40, classes=16, shard_tokens=10_000, max_frequent=500
)
SUBJECTS, VERBS, OBJECTS = (
    [f"{prefix}{n}" for n in range(8)] for prefix in ("who", "does", "what")
)


def generate_sentences(seed):
    """Generate one rare word followed by synthetic subject-verb-object sentences."""
    rng = random.Random(seed)
    words = [
        rng.choice(category)
        for _ in range(40)
        for category in (SUBJECTS, VERBS, OBJECTS)
    ]
    return " ".join([f"rare{rng.randrange(60)}", *words])


def reference_tokenize(text):
    return [*words_of(text), b""]


def reference_unigram_scores(training, rows):
    counts = Counter(token for text in training for token in reference_tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(reference_tokenize(text)),
            sum(token in counts for token in reference_tokenize(text)),
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in reference_tokenize(text)
            ),
        )
        for doc_id, text, *_ in rows
    ]


@pytest.fixture(scope="module")
def training():
    return [generate_sentences(seed) for seed in range(600)]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        documents(spark, make_document_rows(training)), SMALL_MODEL_SETTINGS
    )


def test_context_does_not_cross_document_boundaries():
    contexts, targets = Contexts.of(
        np.array([5, 6, 7, 0, 0, 8, 0]), np.array([0, 4, 5, 7]), 2
    ).batch(0)
    assert contexts.tolist() == [[0, 0], [0, 5], [5, 6], [6, 7], [0, 0], [0, 0], [0, 8]]
    assert targets.tolist() == [5, 6, 7, 0, 0, 8, 0]


def test_counts_are_exact_for_frequent_rare_and_unknown_tokens(spark, training, model):
    rows = make_document_rows(
        [generate_sentences("new"), "RARE7 rare7 unseen Who1", random_text(0, 20)]
    )
    assert model.rare_counts.count() == 60
    scored_df = model.score(documents(spark, rows))
    assert_same_rows(
        collect_tuples(scored_df.drop("score")),
        reference_unigram_scores(training, rows),
    )


def test_next_token_probabilities_sum_to_one(model):
    rare_counts = [count for _, count in collect_tuples(model.rare_counts)]
    counts = np.array([*model.vocabulary.counts, *rare_counts, 0]) + 0.5
    symbols = model.vocabulary.symbols_of(np.arange(len(counts)))
    for context in ([0, 0, 0], [3, 9, 17], [symbols[-1]] * 3):
        sequences = np.array([[*context, symbol] for symbol in symbols])
        contexts = Contexts.of(
            sequences.ravel(),
            np.arange(len(sequences) + 1) * 4,
            SMALL_MODEL_SETTINGS.context,
        )
        gains = model.network.gains(contexts)[3::4]
        assert counts / counts.sum() @ np.exp(gains) == pytest.approx(1, abs=1e-5)


def test_held_out_text_scores_above_baseline_and_reversed_text_below(spark, model):
    text = generate_sentences("held out")
    docs = documents(
        spark, make_document_rows([text, " ".join(reversed(text.split()))])
    )
    original_row, reversed_row = sorted(model.score(docs).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < reversed_row.base_score
    # Knowing the next word's category narrows 24 candidates to 8, a gain of log10(3) per token.
    assert (
        original_row.score - original_row.base_score
    ) / original_row.n_tokens > 0.85 * math.log10(3)


def test_partitioning_does_not_change_the_model(spark, training, model):
    retrained_model = train_language_model(
        documents(spark, make_document_rows(training)[::-1]).repartition(7),
        SMALL_MODEL_SETTINGS,
    )
    docs = documents(spark, make_document_rows(training[:5]))
    assert_same_rows(
        collect_tuples(retrained_model.score(docs)), collect_tuples(model.score(docs))
    )


def test_heavily_duplicated_row_does_not_skew_training_shards(
    spark, training, monkeypatch
):
    shard_sizes = []

    def record_shard_sizes(network, shards, rate):
        shard_sizes.extend(
            size for _, size in collect_tuples(shards.groupBy("shard").count())
        )
        return network

    monkeypatch.setattr(language_model, "_averaged_round", record_shard_sizes)
    rows = [*make_document_rows(training), *[document(None, training[0])] * 600]
    train_language_model(documents(spark, rows), SMALL_MODEL_SETTINGS)
    assert sum(shard_sizes) == len(rows)
    assert (
        max(shard_sizes) * len(reference_tokenize(training[0]))
        < 1.5 * SMALL_MODEL_SETTINGS.shard_tokens
    )


def test_trains_on_and_scores_each_edge_case_row(odd_docs):
    scored_df = train_language_model(odd_docs, SMALL_MODEL_SETTINGS).score(odd_docs)
    expected = reference_unigram_scores(
        [text for _, text, *_ in EDGE_CASE_ROWS], EDGE_CASE_ROWS
    )
    assert_same_rows(collect_tuples(scored_df.drop("score")), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_model_trained_on_empty_input_has_no_known_tokens(odd_docs, no_docs):
    empty_model = train_language_model(no_docs)
    assert empty_model.score(no_docs).collect() == []
    assert set(
        collect_tuples(empty_model.score(odd_docs).select("n_known", "score"))
    ) == {(0, 0.0)}
