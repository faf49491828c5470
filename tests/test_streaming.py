"""Tests that streaming jobs match batch results regardless of ordering, batching or restarts."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from epilake.plans.incremental import read_running_rollup
from epilake.plans.segments import build_reference_model, build_location_points
from epilake.queries import streams
from epilake.queries.inputs import Inputs
from epilake.queries.trusted import MAIN_COLUMNS
from epilake.schemas import CASES, COUNTRIES
from epilake.sources.versioned import VersionedTable
from epilake.streaming import inbox, jobs
from tests.comparison import assert_matches_sql
from tests.rows import case_row, country, make_df, collect_tuples

NEWEST_FIRST = "-unix_seconds(fetched_at)"
SHUFFLED_ORDER = "hash(monotonically_increasing_id())"


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def table(spark, target):
    return VersionedTable(spark, target)


@pytest.fixture
def run_with_crashes(monkeypatch, tmp_path):
    """Replay rows through a job, simulating a crash between each batch's write and its commit."""
    checkpoint = tmp_path / "checkpoint"
    catch_up = inbox.catch_up

    def crash_and_resume(job):
        catch_up(job)
        last_commit = max(
            (checkpoint / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        catch_up(job)
        assert last_commit.exists()

    def run(job, df, order_expr, **job_kwargs):
        monkeypatch.setattr(inbox, "catch_up", crash_and_resume)
        inbox.replay(
            df, expr(order_expr), partial(job, checkpoint=str(checkpoint), **job_kwargs)
        )
        assert len(list((checkpoint / "commits").glob("[0-9]*"))) == 3

    return run


def test_trusted_rows_are_appended_exactly_once(
    spark, run_with_crashes, inputs, target
):
    job_kwargs = {"countries": inputs.countries, "target": target}
    run_with_crashes(jobs.append_trusted, inputs.cases, NEWEST_FIRST, **job_kwargs)
    stored_df = spark.read.parquet(target).select(*MAIN_COLUMNS, "fetched_at")
    assert_matches_sql(stored_df, streams.STREAM_TRUSTED_JOINED_SQL, inputs.data_dir)
    assert Path(target, "continent=Velmora").is_dir()


def test_rollup_counts_late_and_redelivered_rows_once(run_with_crashes, inputs, table):
    job_kwargs = {"countries": inputs.countries, "table": table}
    run_with_crashes(jobs.maintain_rollup, inputs.cases, SHUFFLED_ORDER, **job_kwargs)
    rollup_df = read_running_rollup(table)
    assert_matches_sql(rollup_df, streams.STREAM_CONTINENT_ROLLUP_SQL, inputs.data_dir)


def test_hourly_intake_counts_late_and_redelivered_rows_once(
    run_with_crashes, inputs, table
):
    job_kwargs = {"countries": inputs.countries, "table": table}
    run_with_crashes(jobs.maintain_intake, inputs.cases, SHUFFLED_ORDER, **job_kwargs)
    assert_matches_sql(table.read(), streams.STREAM_HOURLY_INTAKE_SQL, inputs.data_dir)


def test_snapshot_keeps_latest_report_with_out_of_order_input(
    run_with_crashes, inputs, table
):
    run_with_crashes(jobs.maintain_snapshot, inputs.cases, NEWEST_FIRST, table=table)
    snapshot_df = jobs.read_snapshot(table)
    assert_matches_sql(snapshot_df, streams.STREAM_LATEST_SNAPSHOT_SQL, inputs.data_dir)


def test_small_batch_does_not_rewrite_snapshot_files(spark, tmp_path, table):
    inbox_dir = str(tmp_path / "inbox")
    files_after_batch = []
    for hours, num_locations in enumerate([500, 2, 1]):
        reports = [
            case_row(f"Place {n}", hours, hours=hours) for n in range(num_locations)
        ]
        make_df(spark, CASES, reports).write.parquet(inbox_dir, mode="append")
        stream_df = inbox.read_inbox(spark, inbox_dir, CASES)
        inbox.catch_up(
            jobs.maintain_snapshot(stream_df, table, str(tmp_path / "checkpoint"))
        )
        files_after_batch.append(set(table.read().inputFiles()))
    assert files_after_batch[0] < files_after_batch[2] and table.read().count() == 502
    updated_df = (
        jobs.read_snapshot(table)
        .filter("rows_seen > 1")
        .select("total_cases", "rows_seen")
    )
    assert sorted(collect_tuples(updated_df)) == [(1, 2), (2, 3)]


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_join_key_is_distributed_across_tasks(
    spark, configure, tmp_path, target
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.files.minPartitionNum": "16"}
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    inbox_dir = str(tmp_path / "inbox")
    location_expr = "if(id % 2 = 0, 'Busy', string(id)) AS location"
    spark.range(0, 16_000, numPartitions=16).selectExpr(location_expr).write.parquet(
        inbox_dir
    )
    countries = make_df(spark, COUNTRIES, [country("Busy")])
    stream_df = inbox.read_inbox(spark, inbox_dir, CASES)
    inbox.catch_up(
        jobs.append_trusted(stream_df, countries, target, str(tmp_path / "checkpoint"))
    )
    hot_key_df = spark.read.parquet(target).filter("continent = 'Velmora'")
    rows_per_task = [
        count
        for _, count in collect_tuples(
            hot_key_df.groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(rows_per_task) == 8_000 and max(rows_per_task) <= 2_500


def test_removes_duplicates_across_batches(spark, run_with_crashes, inputs, target):
    run_with_crashes(
        jobs.append_first_arrivals, inputs.cases, SHUFFLED_ORDER, target=target
    )
    stored_df = jobs.read_deduplicated_reports(spark, target)
    assert_matches_sql(stored_df, streams.STREAM_RAW_DEDUPLICATE_SQL, inputs.data_dir)


def test_segment_labels_are_appended_exactly_once(
    spark, run_with_crashes, inputs, target
):
    model = build_reference_model(build_location_points(inputs.cases, inputs.countries))
    job_kwargs = {"countries": inputs.countries, "model": model, "target": target}
    run_with_crashes(
        jobs.append_segments, inputs.download, SHUFFLED_ORDER, **job_kwargs
    )
    stored_df = spark.read.parquet(target).drop("batch")
    assert_matches_sql(stored_df, streams.STREAM_CLUSTER_SCORING_SQL, inputs.data_dir)


def test_max_batch_bytes_splits_backlog_into_batches_in_one_run(
    spark, tmp_path, target
):
    inbox_dir = str(tmp_path / "inbox")
    for locations in ("AAB", "BC", "AD"):
        batch_df = make_df(spark, CASES, [case_row(location) for location in locations])
        batch_df.coalesce(1).write.parquet(inbox_dir, mode="append")
    stream_df = inbox.read_inbox(spark, inbox_dir, CASES, max_batch_bytes=1)
    inbox.catch_up(
        jobs.append_first_arrivals(stream_df, target, str(tmp_path / "checkpoint"))
    )
    assert sorted(row.location for row in spark.read.parquet(target).collect()) == list(
        "ABCD"
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_removes_duplicates_when_batches_share_a_timestamp(spark, tmp_path, target):
    inbox_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"

    def run_stream():
        stream_df = inbox.read_inbox(spark, str(inbox_dir), CASES)
        inbox.catch_up(jobs.append_first_arrivals(stream_df, target, str(checkpoint)))

    make_df(spark, CASES, [case_row("A")]).coalesce(1).write.parquet(str(inbox_dir))
    (first_file,) = inbox_dir.glob("*.parquet")
    run_stream()
    # A deliberately corrupt file fails the second batch after its timestamp is in the offset log.
    (inbox_dir / "copy.parquet").write_text("unreadable")
    with pytest.raises(StreamingQueryException):
        run_stream()
    offsets_dir = checkpoint / "offsets"
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    first_timestamp = timestamp_pattern.search((offsets_dir / "0").read_text())[0]
    (offsets_dir / "1").write_text(
        timestamp_pattern.sub(first_timestamp, (offsets_dir / "1").read_text())
    )
    (offsets_dir / ".1.crc").unlink()
    (inbox_dir / "copy.parquet").write_bytes(first_file.read_bytes())
    run_stream()
    assert jobs.read_deduplicated_reports(spark, target).count() == 1
