"""Case history views in which each location counts once, regardless of reporting frequency.

Each view aggregates by location before joining, so both sides have one row per join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    trunc,
    when,
)

from epilake.functions.dates import parse_date
from epilake.functions.measures import rate
from epilake.operators.columns import drop_incomplete_rows, with_pushdown_barrier
from epilake.operators.joins import NO_HOT_KEYS
from epilake.operators.keys import greatest_on_each_side, greatest_per_key
from epilake.operators.ordering import descending_sort_keys, top_k_per_group
from epilake.plans.trusted import prepare_cases, join_countries
from epilake.runtime import checkpoint_dataframe
from epilake.schemas import RATE, REPORT_DATE

# Sort keys that determine a location's latest report. The report date comes first, so a
# late-arriving older report never replaces a newer one; the totals only break ties.
RECENCY_COLUMNS = (REPORT_DATE, "fetched_at", "total_cases", "total_deaths")

# The columns of a location's current row, in storage order.
CURRENT_COLUMNS = ("location", REPORT_DATE, "total_cases", "total_deaths", "fetched_at")


def reports_with_location(cases: DataFrame) -> DataFrame:
    """Return the reports that have a location, with their parsed date, totals and fetch time."""
    return drop_incomplete_rows(
        prepare_cases(cases.select(*CURRENT_COLUMNS)), ["location"]
    )


def latest_reports(cases: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each location's latest report, with optional aggregates over all its reports."""
    return greatest_per_key(
        reports_with_location(cases), ["location"], RECENCY_COLUMNS, *aggregates
    )


def latest_snapshot(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one enriched row per location, with all case values from its latest report."""
    return join_countries(latest_reports(cases), countries, NO_HOT_KEYS).select(
        "location",
        "continent",
        REPORT_DATE,
        "total_cases",
        "total_deaths",
        "population",
        RATE,
        "fetched_at",
    )


def continent_rates(snapshot: DataFrame) -> DataFrame:
    """Compute the population-weighted and unweighted mean case rates for each continent."""
    return (
        drop_incomplete_rows(snapshot, ["continent", "total_cases"])
        .filter("population > 0")
        .groupBy("continent")
        .agg(
            count("*").alias("locations"),
            F.sum("total_cases").alias("total_cases"),
            F.sum("population").alias("population"),
            rate(F.sum("total_cases"), F.sum("population")).alias(f"weighted_{RATE}"),
            avg(RATE).alias(f"avg_{RATE}"),
        )
    )


def top_per_continent(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` locations by total cases for each continent."""
    candidates = drop_incomplete_rows(snapshot, ["continent", "total_cases"])
    ranked = top_k_per_group(
        candidates, ["continent"], descending_sort_keys("total_cases", "location"), k
    )
    return ranked.select(
        "continent", "position", "location", "total_cases", "population", RATE
    )


def diff_download(existing: DataFrame, download: DataFrame) -> DataFrame:
    """Return the locations that a download adds or drops, or whose date or totals it changes."""
    latest_pairs = greatest_on_each_side(
        reports_with_location(existing),
        reports_with_location(download),
        ["location"],
        RECENCY_COLUMNS,
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old.dropFields("fetched_at") != new.dropFields("fetched_at"), "changed")
    )
    compared_columns = {
        "date": REPORT_DATE,
        "cases": "total_cases",
        "deaths": "total_deaths",
    }
    value_columns = [
        expr(f"{side}.{column} AS {side}_{label}")
        for label, column in compared_columns.items()
        for side in ("old", "new")
    ]
    return latest_pairs.select(
        "location", change_type.alias("change"), *value_columns
    ).filter("change IS NOT NULL")


def find_decreasing_totals(cases: DataFrame) -> DataFrame:
    """Find the dates on which a location's cumulative total fell from its previous report date."""
    daily_totals = (
        _dated_totals(cases)
        .groupBy("location", "report_date")
        .agg(F.max("total_cases").alias("total_cases"))
    )
    # Aggregating to one row per day bounds the window partition size, even for skewed locations.
    date_window = Window.partitionBy("location").orderBy("report_date")
    return (
        daily_totals.withColumn("previous_date", lag("report_date").over(date_window))
        .withColumn("previous_total", lag("total_cases").over(date_window))
        .filter("total_cases < previous_total")
        .withColumn("decrease", expr("previous_total - total_cases"))
    )


def month_end_totals(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each continent's month-end case total for every month with at least one report.

    A location's last total is carried forward through months without a report. To avoid a row per
    location and month, the continent's total is computed as a running sum of per-location deltas.
    """
    monthly_changes = checkpoint_dataframe(_monthly_changes(cases, countries))
    # The number of calendar months bounds both this array and the window partitions below.
    months = monthly_changes.agg(collect_set("month_start")).scalar()
    month_window = Window.partitionBy("continent").orderBy("month_start")
    intervals = monthly_changes.select(
        "continent",
        col("month_start").alias("first_month"),
        lead("month_start").over(month_window).alias("next_month"),
        F.sum("newcomers").over(month_window).alias("locations"),
        F.sum("change").over(month_window).alias("total_cases"),
    )
    months_in_interval = "filter(months, m -> m >= first_month AND (next_month IS NULL OR m < next_month))"
    return (
        intervals.withColumn("months", months)
        .withColumn("month_start", explode(expr(months_in_interval)))
        .select("continent", "month_start", "locations", "total_cases")
        .withColumn(
            "change", col("total_cases") - lag("total_cases").over(month_window)
        )
    )


def _dated_totals(cases: DataFrame) -> DataFrame:
    """Return the reports that have a location, a case total and a parseable ``report_date``."""
    totals = cases.filter("location <> '' AND total_cases IS NOT NULL")
    parsed = with_pushdown_barrier(totals, report_date=parse_date(REPORT_DATE))
    return parsed.filter("report_date IS NOT NULL").select(
        "location", "report_date", "total_cases"
    )


def _monthly_changes(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the case delta and number of newly reporting locations per continent and month."""
    totals = _dated_totals(cases).withColumn(
        "month_start", trunc("report_date", "month")
    )
    latest_per_month = greatest_per_key(
        totals, ["location", "month_start"], ["report_date", "total_cases"]
    )
    previous_total = lag("total_cases").over(
        Window.partitionBy("location").orderBy("month_start")
    )
    continents = countries.filter("continent <> ''").select("location", "continent")
    return (
        latest_per_month.withColumn("previous", previous_total)
        .join(continents, "location")
        .groupBy("continent", "month_start")
        .agg(
            expr("sum(total_cases - coalesce(previous, 0)) AS change"),
            expr("count_if(previous IS NULL) AS newcomers"),
        )
    )
