"""Tests that the quality ranker recovers known weights and classifies held-out documents."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from epilake.llm.quality import (
    QualityModel,
    fit_bradley_terry,
    fit_ranking,
    sample_preference_pairs,
    quantile_threshold,
    train_classifier,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, random_text
from tests.rows import make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(doc_id):
    """Generate synthetic text for ``doc_id``; every fifth document is low quality."""
    words = random_text(doc_id, 30 + doc_id % 170).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words) if doc_id % 5 else low_quality_texts[doc_id % 3]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_document_rows(map(text_of, range(600))))


@pytest.fixture(scope="module")
def model(spark, docs):
    valid_labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)]
    invalid_labels = [(None, 0), (300, None), (301, 0), (301, 1), (9999, 0), (302, 7)]
    return train_classifier(
        docs,
        make_df(
            spark, LABELS_SCHEMA, [*valid_labels, *valid_labels[:9], *invalid_labels]
        ),
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -0.01, 0.0, 0.0])
    differences = rng.normal(size=(40_000, 4)) * [1, 100, 1, 0]
    flip_mask = rng.random(len(differences)) > 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    differences[flip_mask] *= -1
    fitted_weights = fit_bradley_terry(differences, ridge=1e-6)
    assert fitted_weights * [1, 100, 1, 1] == pytest.approx([2, -1, 0, 0], abs=0.06)


def test_rejects_exactly_the_low_quality_documents_including_unlabelled(docs, model):
    accepted_ids = {row.doc_id for row in model.accepted(docs).collect()}
    assert accepted_ids == {doc_id for doc_id in range(600) if doc_id % 5}
    scores = dict(collect_tuples(docs.select("doc_id", model.score(cutoff=0.3))))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == accepted_ids


def test_learns_ranking_from_pairwise_preferences(spark, docs):
    rng = random.Random(0)
    lengths = [len(text_of(n).split()) for n in range(600)]
    sampled_pairs = (rng.sample(range(300), 2) for _ in range(500))
    training_pairs = [
        tuple(sorted(pair, key=lengths.__getitem__)) for pair in sampled_pairs
    ] + [(None, 1), (1, -1)]
    ranking = fit_ranking(
        docs, make_df(spark, "winner long, loser long", training_pairs)
    )
    strengths = dict(collect_tuples(docs.select("doc_id", ranking.strength())))
    sampled_pairs = (rng.sample(range(300, 600), 2) for _ in range(500))
    held_out_pairs = [sorted(pair, key=lengths.__getitem__) for pair in sampled_pairs]
    assert (
        np.mean(
            [
                strengths[shorter_id] > strengths[longer_id]
                for shorter_id, longer_id in held_out_pairs
            ]
        )
        > 0.95
    )


def test_preference_pairs_respect_max_pairs_and_rank_positive_above_negative(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n >= 10)) for n in range(1000)])
    pairs = collect_tuples(sample_preference_pairs(labels_df, max_pairs=200))
    assert len(pairs) == 200 and all(winner >= 10 > loser for winner, loser in pairs)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("share", "cut"), [(0, -math.inf), (0.25, 49.5), (0.8, 99.5), (1, math.inf)]
)
def test_quantile_threshold_is_exact_and_does_not_split_ties(spark, share, cut):
    values_df = spark.range(201).select(
        expr("if(id < 200, double(least(id, 100)), NULL) AS x")
    )
    assert quantile_threshold(values_df, "x", share) == cut


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    scored_rows = collect_tuples(odd_docs.select("text", model.score()))
    distinct_text_scores = {(text or "", score) for text, score in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len(distinct_text_scores) == len(dict(distinct_text_scores))
    assert model.accepted(odd_docs).columns == odd_docs.columns


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, request, table):
    docs = request.getfixturevalue(table)
    untrained_model = train_classifier(
        docs, make_df(spark, LABELS_SCHEMA, [(7, 1), (8, 1), (404, 0)])
    )
    assert untrained_model == QualityModel()
    assert (
        collect_tuples(untrained_model.accepted(docs).select(untrained_model.score()))
        == [(1.0,)] * docs.count()
    )


def test_trains_on_edge_case_rows(spark, odd_docs):
    trained_model = train_classifier(
        odd_docs, make_df(spark, LABELS_SCHEMA, [(1, 0), (3, 0), (7, 1), (8, 1)])
    )
    accepted_ids = {row.doc_id for row in trained_model.accepted(odd_docs).collect()}
    assert accepted_ids & {1, 3, 7, 8} == {7, 8}
