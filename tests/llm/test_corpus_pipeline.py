"""Test each pipeline stage on sample documents with injected defects and on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from epilake.llm.queries import inputs
from epilake.runtime import materialize
from tests.llm.corpus import document, documents
from tests.rows import collect_tuples


def results_by_stage(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, small_dir):
    sample_df = inputs.documents(spark, small_dir)
    quality_df = sample_df.join(
        inputs.labels(spark, small_dir).filter("quality = 1"), "doc_id", "semi"
    )
    clean_texts = {
        row.doc_id: row.text for row in quality_df.filter("n_chars > 1500").collect()
    }
    base_texts = [
        " ".join(reversed(text.split()))
        for text in sorted(set(clean_texts.values()))[:30:5]
    ]
    # The boilerplate banner, spam text and near-duplicate are synthetic.
    banner = "This page uses small files to remember who you are"
    injected = [
        document(1000 + n, f"{text}\n{banner}") for n, text in enumerate(base_texts[:5])
    ]
    injected += [
        document(1005, base_texts[5]),
        document(1006, f"{base_texts[5]} and more"),
    ]
    injected += [document(1007, "BUY!! NOW!! " * 90)]

    docs = sample_df.unionByName(documents(spark, injected))
    *stage_dfs, encoded_df = results_by_stage(spark, docs, small_dir)
    assert all(df.dtypes == sample_df.dtypes for df in stage_dfs)
    filtered, trimmed, deduped, _ = (
        dict(collect_tuples(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert (
        filtered.keys() >= {*clean_texts, *range(1000, 1007)} and 1007 not in filtered
    )
    assert trimmed.keys() == filtered.keys()
    assert [doc_id for doc_id, text in trimmed.items() if banner in text] == [1004]
    assert stage_dfs[1].filter("n_chars <> length(text)").isEmpty()
    assert deduped.keys() & range(1000, 1008) == set(range(1000, 1006))

    mixed_counts = Counter(collect_tuples(stage_dfs[3].select("doc_id", "text")))
    assert mixed_counts.keys() <= deduped.items() and set(mixed_counts.values()) == {
        1,
        2,
    }
    round_trip_counts = Counter(
        collect_tuples(encoded_df.select("doc_id", "round_trip"))
    )
    assert round_trip_counts == {
        (doc_id, True): count for (doc_id, _), count in mixed_counts.items()
    }


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, request, small_dir, table, name, stage
):
    docs = request.getfixturevalue(table)
    result = materialize(stage(spark, docs, small_dir))
    assert result.columns == docs.columns or name == "sentencepiece"
    assert set(collect_tuples(result.select("doc_id"))) <= set(
        collect_tuples(docs.select("doc_id"))
    )
    assert result.isEmpty() == docs.isEmpty()
