"""Tests for source mixing against hand-computed word budgets."""

import random
from collections import Counter

import pytest

from epilake.llm.mixing import plan_mix, rotating_weights
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, document, documents, random_text, words_of
from tests.rows import make_df, collect_tuples


def make_weights_df(spark, **weights):
    return make_df(spark, "source string, weight double", list(weights.items()))


def words_by_source(df):
    totals = Counter()
    for row in df.collect():
        totals[row.source] += len(words_of(row.text))
    return totals


@pytest.fixture
def rows():
    """Return skewed rows with 7,000 words in one source and 700 in each of three others."""
    sources = ["hot"] * 1000 + ["a", "b", "unweighted"] * 100
    random.Random(0).shuffle(sources)
    return [document(n, random_text(n, 7), source) for n, source in enumerate(sources)]


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_excess_from_capped_sources_and_meets_budgets(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(
        docs, make_weights_df(spark, hot=4, a=5, b=1), share=1, max_epochs=2
    )
    # Uncapped, "a" gets 4,550 of 9,100 words. Capping it raises "b" from 910 to 1,540, also over the cap.
    budgets = {"a": 1400, "b": 1400, "hot": 6300}
    assert dict(collect_tuples(plan.sources.select("source", "target"))) == {
        **budgets,
        "unweighted": 0,
    }
    assert words_by_source(plan.mix(docs)) == budgets


def test_truncated_document_keeps_leading_words(spark):
    text = "  one\ttwo\n three four five"
    docs = documents(spark, [document(1, text)])
    plan = plan_mix(docs, make_weights_df(spark, web=1), share=2.6, max_epochs=3)
    assert sorted(row.text for row in plan.mix(docs).collect()) == [
        text[:16],
        text,
        text,
    ]
    assert [row.text for row in plan.mix(docs, whole_documents=True).collect()] == [
        text
    ] * 3
    assert plan.allot(docs).first().taken == 13


def test_sampling_depends_only_on_seed(spark, configure, rows):
    def sample_doc_ids(docs, seed):
        plan = plan_mix(
            docs, make_weights_df(spark, hot=1), share=0.3, max_epochs=1, seed=seed
        )
        return {row.doc_id for row in plan.mix(docs).collect()}

    baseline_ids = sample_doc_ids(documents(spark, rows), seed=1)
    assert (
        0.2
        < len(baseline_ids & sample_doc_ids(documents(spark, rows), seed=2))
        / len(baseline_ids)
        < 0.6
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert (
        sample_doc_ids(documents(spark, rows[::-1]).repartition(7), seed=1)
        == baseline_ids
    )


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = [None, "é", "b", "Z", "src10", "src2", "b"]
    weights_df = rotating_weights(
        documents(spark, [document(0, "", s) for s in sources]), (3, 1, 2)
    )
    assert dict(collect_tuples(weights_df)) == {
        "Z": 3,
        "b": 1,
        "src10": 2,
        "src2": 3,
        "é": 1,
        None: 2,
    }


def test_edge_case_rows_have_exact_word_counts_and_preserve_columns(odd_docs):
    plan = plan_mix(
        odd_docs, rotating_weights(odd_docs, (3, 1, 2)), share=1.5, max_epochs=2
    )
    word_counts = [(doc_id, len(words_of(text))) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_same_rows(
        collect_tuples(plan.allot(odd_docs).select("doc_id", "size")), word_counts
    )

    mixed_df = plan.mix(odd_docs)
    assert mixed_df.columns == odd_docs.columns
    assert all(words_of(row.text) and row.Share == "own" for row in mixed_df.collect())
    targets = dict(collect_tuples(plan.sources.select("source", "target")))
    assert words_by_source(mixed_df) == pytest.approx(targets, abs=1)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(count for _, count in word_counts)
    )


def test_empty_input_returns_empty_mix(no_docs):
    plan = plan_mix(no_docs, rotating_weights(no_docs, [1]), share=1.5, max_epochs=2)
    assert plan.mix(no_docs).collect() == []
