"""Tests for Hilbert curve indexing and for shard balance, completeness and pruning."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from epilake.llm.hilbert import hilbert_index
from epilake.llm.sharding import (
    assign_shards,
    find_matching_shards,
    read_shards,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import document, documents, with_conflicting_columns
from tests.rows import make_df, collect_tuples

DIMENSIONS = ["source", "lang", "n_chars"]


@pytest.fixture
def rows():
    """Return skewed rows, a third of which share the same text and Hilbert cell."""
    rng = random.Random(0)
    random_rows = [
        document(
            n, "é" * rng.randrange(200), f"s{rng.randrange(8)}", rng.choice("abcd")
        )
        for n in range(1400)
    ]
    return random_rows + [
        document(n, "copy " * 40, "s3", "b") for n in range(1400, 2100)
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = list(product(range(1 << bits), repeat=dimensions))
    grid_df = make_df(
        spark, ", ".join(f"c{axis} int" for axis in range(dimensions)), cells
    )
    ordered_cells = sorted(
        collect_tuples(
            grid_df.select(hilbert_index(list(map(col, grid_df.columns)), bits), "*")
        )
    )
    assert [index for index, *_ in ordered_cells] == list(range(len(cells)))
    assert {
        sum(abs(a - b) for a, b in zip(p[1:], q[1:]))
        for p, q in pairwise(ordered_cells)
    } == {1}


@pytest.mark.usefixtures("as_if_large")
def test_written_shards_are_balanced_and_hilbert_ordered_with_contiguous_slots(
    spark, tmp_path, rows
):
    path = str(tmp_path / "shards")
    write_shards(documents(spark, rows), path, DIMENSIONS, shards=3)
    stored_df = read_shards(spark, path)
    assert_same_rows(
        collect_tuples(stored_df.drop("curve_position", "shard", "slot")), rows
    )
    assert len(list(tmp_path.glob("shards/data/shard=1/*.parquet"))) > 1

    ordered = stored_df.toPandas().sort_values(["shard", "slot"])
    assert ordered.curve_position.is_monotonic_increasing
    assert ordered.slot.tolist() == ordered.groupby("shard").cumcount().tolist()
    sizes = ordered.text.map(lambda text: len(text.encode()) + 16)
    assert (
        sizes.groupby(ordered.shard).sum() - sizes.sum() / 3
    ).abs().max() <= sizes.max()


def test_range_filters_on_any_dimension_prune_shards(spark, tmp_path, rows):
    path = str(tmp_path / "shards")
    write_shards(
        documents(spark, rows[:1400]), path, DIMENSIONS, shards=64, weight=lit(1)
    )
    ranges = {"source": ("s0", "s1"), "lang": ("d", "d"), "n_chars": (0, 45)}
    for dimension, bounds in ranges.items():
        assert len(find_matching_shards(spark, path, {dimension: bounds})) <= 32

    matching_shards = find_matching_shards(spark, path, ranges)
    assert len(matching_shards) <= 4
    for shard in set(range(1, 64)) - set(matching_shards):
        for file in tmp_path.glob(f"shards/data/shard={shard}/*.parquet"):
            file.write_text("no longer Parquet")
    expected = [
        (row[0],) for row in rows if row[3] <= "s1" and row[2] == "d" and row[4] <= 45
    ]
    assert_same_rows(
        collect_tuples(read_shards(spark, path, ranges).select("doc_id")), expected
    )


def test_shard_row_counts_differ_by_at_most_one_regardless_of_partitioning(
    spark, configure, rows
):
    def collect_shard_assignments(docs):
        assigned_df = assign_shards(docs, DIMENSIONS, 40, weight=lit(1))
        return dict(collect_tuples(assigned_df.select("doc_id", "shard")))

    baseline = collect_shard_assignments(documents(spark, rows))
    assert set(Counter(baseline.values()).values()) == {52, 53}
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        collect_shard_assignments(documents(spark, rows[::-1]).repartition(5))
        == baseline
    )


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_row_does_not_skew_shards(spark, tmp_path, rows):
    duplicates = [*[document(None, "copy " * 40, "s3", "b")] * 700, *rows[:100]]
    docs = with_conflicting_columns(documents(spark, rows[:1300] + duplicates))
    path = str(tmp_path / "s")
    write_shards(docs, path, DIMENSIONS, shards=40, weight=lit(1))
    stored_df = read_shards(spark, path)
    assert_same_rows(
        collect_tuples(stored_df.drop("curve_position", "shard", "slot")),
        collect_tuples(docs),
    )
    shard_slots = set(collect_tuples(stored_df.select("shard", "slot")))
    assert set(Counter(shard for shard, _ in shard_slots).values()) == {52, 53}


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_tables_round_trip(spark, request, tmp_path, table):
    docs = request.getfixturevalue(table)
    path = str(tmp_path / "shards")
    write_shards(docs, path, DIMENSIONS, shards=40)
    stored_df = read_shards(spark, path)
    assert_same_rows(
        collect_tuples(stored_df.drop("curve_position", "shard", "slot")),
        collect_tuples(docs),
    )
    assert stored_df.select("shard", "slot").distinct().count() == docs.count()


def test_write_fails_if_dataset_already_exists(tmp_path, no_docs):
    (tmp_path / "data").mkdir()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(no_docs, str(tmp_path), DIMENSIONS, shards=2)
