"""Tests for queries on the sample tables against reference SQL or expected invariants."""

import re
import zlib

import duckdb
import pandas as pd
import pytest

from epilake.llm.queries import duplicates, layout, neighbours, scores, tokens
from epilake.llm.queries.duplicates import NEAR_DUPLICATE_TEXTS_SQL, REPEATED_LINES_SQL
from epilake.llm.queries.neighbours import BEST_INNER_PRODUCTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.corpus import words_of


@pytest.fixture(scope="module")
def texts(medium_dir):
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


def to_pandas_by_doc_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


def expected_folds(doc_ids):
    return pd.Series(
        [zlib.crc32(str(doc_id).encode()) % 5 for doc_id in doc_ids], doc_ids
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(duplicates.repeated_lines, REPEATED_LINES_SQL, id="lines"),
        pytest.param(
            duplicates.near_duplicate_texts, NEAR_DUPLICATE_TEXTS_SQL, id="texts"
        ),
        pytest.param(
            neighbours.best_inner_products, BEST_INNER_PRODUCTS_SQL, id="search"
        ),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def test_source_mix_meets_per_source_word_targets(spark, capsys, medium_dir, texts):
    result_df = layout.source_mix(spark, medium_dir)
    mix = to_pandas_by_doc_id(result_df)
    assert mix["size"].equals(texts.map(words_of).map(len))
    assert mix.taken.between(0, 2 * mix["size"]).all()
    source_totals = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange hash", capsys.readouterr().out)


def test_shard_files_contain_all_documents(spark, medium_dir, texts):
    shards = to_pandas_by_doc_id(layout.hilbert_shards(spark, medium_dir))
    assert shards.text_crc32.equals(texts.str.encode("utf-8").map(zlib.crc32))
    assert shards["size"].equals(texts.str.encode("utf-8").map(len) + 16)
    assert set(shards.shard) == set(range(40))


def test_quality_model_predicts_held_out_labels(spark, medium_dir, texts):
    scored = to_pandas_by_doc_id(scores.quality_scores(spark, medium_dir))
    assert scored.held_out.equals(expected_folds(texts.index) == 0)
    assert (scored.predicted == (scored.score >= 0.3)).all()
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet").set_index("doc_id")
    held_out = scored[scored.held_out].join(labels, how="inner")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir, texts
):
    scored = to_pandas_by_doc_id(scores.language_model_scores(spark, medium_dir))
    assert scored.held_out.equals(expected_folds(texts.index) == 1)
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    held_out = scored[scored.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_every_document_is_encoded_and_packed(spark, medium_dir, texts):
    encoded = to_pandas_by_doc_id(tokens.piece_ids(spark, medium_dir).drop("ids"))
    assert encoded.index.equals(texts.index) and encoded.round_trip.all()
    segments_df = tokens.packed_sequences(spark, medium_dir).selectExpr(
        "inline(segments)"
    )
    assert to_pandas_by_doc_id(segments_df.where("part = 0")).index.equals(texts.index)
