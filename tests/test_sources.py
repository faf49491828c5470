"""Tests for read/write round trips, failed-write recovery and idempotent writes."""

import uuid
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import ParseException, SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true
from epilake.schemas import CASES
from epilake.sources.catalog import (
    ensure_database,
    query_dataframes,
    register_csv_table,
)
from epilake.sources.csv import (
    read_csv,
    read_csv_with_row_ids,
    read_csv_strict,
    write_csv,
)
from epilake.sources.parquet import read_partitioned, write_parquet, write_partitioned
from epilake.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_NAMES
from tests.rows import case_row, make_df, collect_tuples

# Synthetic strings that CSV parsers commonly mishandle.
EDGE_CASE_TEXT = [
    '"',
    '""',
    "\r",
    "a\r\nb",
    "\n",
    " ",
    '\\"',
    "﻿a",
    '\0"',
    "x" * 70_000,
]


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex}"
    ensure_database(spark, name)
    return name


def insert_countries(table, countries):
    writer = countries.write.option("createTableColumnTypes", "location VARCHAR(1000)")
    writer.jdbc(table.url, table.name, mode="append")


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    rows = [
        case_row(
            text,
            2**63 - 1,
            hours=1e-6,
            remarks=text,
            total_deaths_per_million=1.2e8 / 7,
        )
        for text in EDGE_CASE_NAMES + EDGE_CASE_TEXT
    ]
    df = make_df(spark, CASES, rows)
    path = str(tmp_path)
    write_csv(df, path)
    assert_same_rows(collect_tuples(read_csv(spark, path, CASES)), collect_tuples(df))
    assert_same_rows(
        collect_tuples(read_csv_strict(spark, path, CASES)), collect_tuples(df)
    )


def test_external_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "cases.csv"
    path.write_bytes(b"total_cases;own.note;location\r\n41128772.0;007;A\r\nn/a;;B\r\n")
    df = read_csv(spark, str(path), CASES, sep=";")
    assert df.dtypes == [
        ("total_cases", "bigint"),
        ("own.note", "string"),
        ("location", "string"),
    ]
    assert collect_tuples(df) == [(41128772, "007", "A"), (None, None, "B")]


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("a,b,c,d\n1,1.5,2024-08-04,x\n")
    inferred_schema = read_csv(spark, str(path)).schema.simpleString()
    assert inferred_schema == "struct<a:int,b:double,c:date,d:string>"


def test_csv_is_splittable_when_multiline_is_disabled(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    path = tmp_path / "download.csv"
    path.write_text(
        "location,total_cases\n" + "".join(f'"A, {n}",{n}\n' for n in range(1000))
    )
    unsplit_df, split_df = (
        read_csv(spark, str(path), CASES, line_breaks=multiline)
        for multiline in (True, False)
    )
    assert (
        unsplit_df.rdd.getNumPartitions() == 1 and split_df.rdd.getNumPartitions() > 10
    )
    assert_same_rows(collect_tuples(split_df), collect_tuples(unsplit_df))


def test_row_ids_preserve_file_order_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    (tmp_path / "one.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(1000)))
    df = read_csv_with_row_ids(spark, str(tmp_path), "line_no")
    assert df.rdd.getNumPartitions() > 3
    assert [int(row.n) for row in df.orderBy("line_no").collect()] == list(range(1000))

    (tmp_path / "two.csv").write_text("n\n1\n")
    with pytest.raises(ValueError, match="single file"):
        read_csv_with_row_ids(spark, str(tmp_path), "line_no")


@pytest.mark.parametrize(
    "parts", [[], [None], ["007", "1"], ["a/b=c%", " x ", "≥", None]]
)
@pytest.mark.parametrize("rebalance", [False, True])
def test_partitioned_parquet_preserves_types_and_values(
    spark, tmp_path, parts, rebalance
):
    df = make_df(spark, "n bigint, part string", list(enumerate(parts)))
    write_partitioned(df, str(tmp_path), "part", rebalance)
    stored_df = read_partitioned(spark, str(tmp_path), "part")
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(collect_tuples(stored_df), collect_tuples(df))


def test_overwrite_drops_stale_partitions_even_in_dynamic_mode(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for part in ("old", "new"):
        write_partitioned(
            make_df(spark, "n int, part string", [(1, part)]), str(tmp_path), "part"
        )
    assert [directory.name for directory in tmp_path.glob("part=*")] == ["part=new"]


@pytest.mark.parametrize(
    "write", [write_csv, write_parquet, partial(write_partitioned, by="part")]
)
def test_writers_only_overwrite_spark_output(spark, tmp_path, write):
    df = make_df(spark, "n int, part string", [(1, "a")])
    (tmp_path / "failed job" / "_temporary").mkdir(parents=True)
    write(df, str(tmp_path / "failed job"))

    (tmp_path / "download.csv").write_text("keep")
    for path in (tmp_path, tmp_path / "download.csv"):
        with pytest.raises(FileExistsError):
            write(df, str(path))
    assert (tmp_path / "download.csv").read_text() == "keep"


def test_read_partitioned_prunes_unrequested_partitions(spark, tmp_path):
    df = make_df(spark, "n int, part string", [(1, "a"), (2, "b"), (3, None)])
    write_partitioned(df, str(tmp_path), "part")
    for file in tmp_path.glob("part=a/*.parquet"):
        file.write_text("no longer Parquet")
    stored_df = read_partitioned(
        spark, str(tmp_path), "part", ["b", None, "absent"], df.schema
    )
    assert set(collect_tuples(stored_df)) == {(2, "b"), (3, None)}


def test_register_csv_table_picks_up_data_and_schema_changes(spark, tmp_path, database):
    path = str(tmp_path / "a report's 100% folder")
    wide_df = make_df(
        spark, "label string, n bigint", [('≥ 0.8, "high"', 1), ("label", 2)]
    )
    register_csv_table(spark, database, "report", wide_df.schema, path)
    assert spark.table(f"{database}.report").count() == 0
    assert list(tmp_path.iterdir()) == []

    for df in (wide_df.repartition(2), wide_df.select("n")):
        write_csv(df, path)
        register_csv_table(spark, database, "report", df.schema, path)
        assert_same_rows(
            collect_tuples(spark.table(f"{database}.report")), collect_tuples(df)
        )


def test_register_csv_table_does_not_replace_unrelated_table(spark, tmp_path, database):
    df = spark.range(3)
    df.write.saveAsTable(f"{database}.report")
    with pytest.raises(ValueError, match="not an external table over"):
        register_csv_table(spark, database, "report", df.schema, str(tmp_path))
    assert spark.table(f"{database}.report").count() == 3


def test_query_dataframes_binds_names_without_changing_session_views(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    query = """WITH big AS (SELECT * FROM numbers WHERE id > 2)
                  SELECT id, '{x}' FROM big ORDER BY id DESC;"""
    assert collect_tuples(query_dataframes(spark, query, numbers=spark.range(5))) == [
        (4, "{x}"),
        (3, "{x}"),
    ]
    assert spark.table("numbers").count() == 1
    with pytest.raises(ParseException):
        query_dataframes(spark, "DROP VIEW numbers", numbers=spark.range(5))


def test_failed_update_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.update("first", lambda df: spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.update("second", lambda df: df.filter(assert_true(df.id < 2).isNull()))
    assert table.read().count() == 3
    assert table.update("second", lambda df: df.union(df))
    assert table.read().count() == 6


def test_updates_are_idempotent_across_runs(spark, tmp_path):
    def double_rows(df):
        return spark.range(1) if df is None else df.union(df)

    updates = [
        ("a", 0),
        ("stream", 0),
        ("a", 0),
        ("stream", 1),
        ("stream", 1),
        ("stream", 0),
    ]
    applied = [
        VersionedTable(spark, str(tmp_path)).update(source, double_rows, batch_id)
        for source, batch_id in updates
    ]
    assert applied == [True, True, False, True, False, False]
    assert VersionedTable(spark, str(tmp_path)).read().count() == 4


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).update(
        "earlier run", lambda df: spark.range(1)
    )
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(4):
        table.update("stream", lambda df: df, batch_id)
    assert sorted(int(directory.name[1:11]) for directory in tmp_path.iterdir()) == [
        1,
        4,
        5,
    ]


def test_append_compacts_small_parts_without_rewriting_large_part(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append("stream", spark.range(1000), DataFrame.distinct)
    large_part_files = set(table.read().inputFiles())
    for batch_id in (*range(1, 13), 12):
        table.append(
            "stream", spark.range(-batch_id, 1 - batch_id), DataFrame.distinct, batch_id
        )
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(-12, 1000)]
    assert large_part_files < set(table.read().inputFiles())
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) <= 4
