"""Read-only data quality audits for data that the reports silently drop or do not validate."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    lower,
    trim,
    unix_micros,
    when,
)

from epilake.functions.cleaning import empty_to_null, non_finite_to_null
from epilake.functions.dates import parse_date, utc_date, utc_month
from epilake.functions.measures import is_integral, rate
from epilake.operators.aggregates import weighted_mean
from epilake.operators.columns import all_not_null, all_positive
from epilake.operators.kmeans import DEFAULT_SETTINGS
from epilake.operators.summaries import ROW_COUNT, statistic_column_name
from epilake.plans.reports import hdi_band
from epilake.plans.trusted import RATE_COUNT, join_location_summaries
from epilake.schemas import DEATH_RATE, FEATURES, HDI, INDICATORS, RATE, REPORT_DATE

LATE_AFTER_DAYS = 7
STALE_AFTER = timedelta(days=30)

# Maximum valid values for the bounded indicators: one index and several percentages.
UPPER_LIMITS = {
    "human_development_index": 1,
    "aged_65_older": 100,
    "aged_70_older": 100,
    "extreme_poverty": 100,
    "diabetes_prevalence": 100,
    "female_smokers": 100,
    "male_smokers": 100,
    "handwashing_facilities": 100,
}

# A three-decimal value missing its decimal point is an integer that is too large by this factor.
MISSING_DECIMAL_FACTOR = 1000


def row_funnel(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Return a single row with the number of joined rows that pass each report's filter."""
    is_complete = all_not_null([RATE, *FEATURES])
    stages = {
        "total_rows": col(ROW_COUNT),
        "matched_rows": when(all_not_null(["matched"]), col(ROW_COUNT)),
        "with_continent": when(all_not_null(["continent"]), col(ROW_COUNT)),
        "with_cases": col(statistic_column_name("count", "total_cases")),
        "with_rate": col(RATE_COUNT),
        "with_hdi": when(all_not_null([HDI]), col(ROW_COUNT)),
        "complete_rows": when(is_complete, col(RATE_COUNT)),
        "valid_rows": when(is_complete & all_positive(FEATURES), col(RATE_COUNT)),
    }
    counts = join_location_summaries(
        cases, countries.withColumn("matched", lit(True))
    ).agg(
        *[
            coalesce(F.sum(row_count), lit(0)).alias(name)
            for name, row_count in stages.items()
        ]
    )
    return counts.withColumn(
        "can_cluster", col("valid_rows") >= DEFAULT_SETTINGS.min_rows
    )


def audit_report_dates(cases: DataFrame) -> DataFrame:
    """Count missing, unparseable, future, late and on-time report dates per fetch month."""
    lag_days = col("lag_days")
    status = (
        when(empty_to_null(REPORT_DATE).isNull(), "missing")
        .when(lag_days.isNull(), "unreadable")
        .when(lag_days < 0, "ahead")
        .when(lag_days > LATE_AFTER_DAYS, "late")
        .otherwise("on_time")
    )
    return (
        cases.withColumn(
            "lag_days", datediff(utc_date("fetched_at"), parse_date(REPORT_DATE))
        )
        .groupBy(utc_month("fetched_at").alias("fetch_month"), status.alias("status"))
        .agg(
            count("*").alias("row_count"),
            F.min(lag_days).alias("min_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def unmatched_locations(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Find case locations missing from the country table and suggest a match where possible.

    ``candidates`` counts the country names that differ only in letter case or surrounding spaces,
    and ``suggestion`` is the first of them in sort order.
    """
    normalized_location = lower(trim("location")).alias("folded")
    known_locations = countries.select("location").filter("location <> ''")
    suggestions = known_locations.groupBy(normalized_location).agg(
        count("*").alias("candidates"), F.min("location").alias("suggestion")
    )
    unmatched = (
        cases.filter("location <> ''")
        .groupBy("location")
        .agg(
            count("*").alias("row_count"), F.max("total_cases").alias("max_total_cases")
        )
        .join(known_locations, "location", "left_anti")
    )
    with_suggestions = unmatched.select("*", normalized_location).join(
        suggestions, "folded", "left"
    )
    return with_suggestions.drop("folded").fillna({"candidates": 0})


def continent_coverage(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute location and population coverage per continent, and count stale locations."""
    last_seen = (
        cases.filter("location <> ''")
        .groupBy("location")
        .agg(F.max("fetched_at").alias("last_seen"))
    )
    latest_fetch_micros = cases.agg(F.max(unix_micros("fetched_at"))).scalar()
    is_stale = latest_fetch_micros - unix_micros(
        "last_seen"
    ) > STALE_AFTER // timedelta(microseconds=1)
    return (
        countries.join(last_seen, "location", "left")
        .withColumn("is_stale", is_stale)
        .groupBy(empty_to_null("continent").alias("continent"))
        .agg(
            expr("count(*) AS locations"),
            expr("count(last_seen) AS reporting"),
            expr("count_if(last_seen IS NULL) AS silent"),
            expr("count_if(is_stale) AS stale"),
            expr("coalesce(sum(population), 0) AS population"),
            expr(
                "coalesce(sum(nvl2(last_seen, population, 0)), 0) AS reporting_population"
            ),
        )
    )


def continent_mismatches(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Count mismatches between the source continent, which the ETL drops, and the country table."""
    reported = (
        cases.filter("location <> ''")
        .groupBy("location", empty_to_null("continent").alias("reported_continent"))
        .agg(count("*").alias("row_count"))
    )
    reference = countries.select(
        "location", empty_to_null("continent").alias("listed_continent")
    )
    return (
        reported.join(reference, "location")
        .filter("reported_continent IS DISTINCT FROM listed_continent")
        .groupBy("reported_continent", "listed_continent")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("locations"))
    )


def death_rate_mismatches(
    cases: DataFrame, countries: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Find locations whose published death rate is inconsistent with the country table population.

    The HDI report shows a case rate based on the stored population next to the published death
    rate. For these locations, the two rates have different denominators.
    """
    implied_populations = (
        cases.filter("location <> '' AND total_deaths > 0")
        .filter(non_finite_to_null(DEATH_RATE) > 0)
        .groupBy("location")
        .agg(
            count("*").alias("compared_rows"),
            rate(F.sum("total_deaths"), F.sum(DEATH_RATE), 1_000_000).alias(
                "implied_population"
            ),
        )
    )
    abs_diff = F.abs(col("implied_population") - col("population"))
    return (
        implied_populations.join(countries, "location")
        .filter(abs_diff.isNull() | (abs_diff > tolerance * col("implied_population")))
        .withColumn("continent", empty_to_null("continent"))
        .select(
            "location", "continent", "compared_rows", "population", "implied_population"
        )
    )


def range_violations(countries: DataFrame) -> DataFrame:
    """Find out-of-range indicator values and suggest fixes for likely missing decimal points."""
    stack_rows = [
        f"'{name}', {name}, double({UPPER_LIMITS.get(name, 'NULL')})"
        for name in INDICATORS
    ]
    unpivot_expr = expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    value = col("stored_value")
    limit = col("upper_limit")
    rescaled = value / MISSING_DECIMAL_FACTOR
    audit_columns = {
        "problem": when(value < 0, "negative").otherwise("too_large"),
        "suggested_value": when(
            is_integral(value) & rescaled.between(0, limit), rescaled
        ),
    }
    return (
        countries.select(
            "location", unpivot_expr.alias("indicator", "stored_value", "upper_limit")
        )
        .filter(
            non_finite_to_null("stored_value").isNotNull()
            & ((value < 0) | (value > limit))
        )
        .withColumns(audit_columns)
        .drop("upper_limit")
    )


def hdi_repair_impact(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Summarize how rows would change HDI category if missing decimal points were restored."""
    hdi = col(HDI)
    is_missing_decimal = is_integral(hdi) & (hdi > 1) & (hdi <= MISSING_DECIMAL_FACTOR)
    repaired_hdi = when(is_missing_decimal, hdi / MISSING_DECIMAL_FACTOR).otherwise(hdi)
    return (
        join_location_summaries(cases, countries, having=[HDI])
        .groupBy(
            hdi_band(hdi).alias("band_as_given"),
            hdi_band(repaired_hdi).alias("band_repaired"),
        )
        .agg(
            F.sum(ROW_COUNT).alias("row_count"),
            count("*").alias("locations"),
            weighted_mean(RATE, RATE_COUNT).alias(f"avg_{RATE}"),
        )
    )
