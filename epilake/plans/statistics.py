"""Statistical analyses of indicators and outcomes that supplement the published reports.

Linear correlations, regression and subtotals also accept the output of
``trusted.join_location_summaries`` as ``joined``.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping_id, lit

from epilake.functions.dates import utc_month
from epilake.operators.aggregates import mean_aggregates
from epilake.operators.columns import normalise_missing_values, drop_incomplete_rows
from epilake.operators.correlation import column_correlations, rank_correlations
from epilake.operators.profile import describe_columns
from epilake.operators.regression import group_regression
from epilake.operators.sketches import (
    distinct_estimates,
    frequent_values,
    quantile_estimates,
)
from epilake.operators.summaries import Summaries
from epilake.plans.reports import BAND_MEANS, hdi_band
from epilake.plans.segments import valid_rows
from epilake.schemas import (
    COUNTRY_NUMERIC_COLUMNS,
    DEATH_RATE,
    FEATURE_BY_LABEL,
    HDI,
    INDICATORS,
    RATE,
)

MIN_REGRESSION_ROWS = 11


def indicator_profile(countries: DataFrame) -> DataFrame:
    """Compute completeness and descriptive statistics for each numeric column, per continent."""
    return describe_columns(
        normalise_missing_values(countries), ["continent"], COUNTRY_NUMERIC_COLUMNS
    )


def indicator_correlations(countries: DataFrame) -> DataFrame:
    """Compute pairwise correlations to identify redundant indicators."""
    pairs = list(combinations(sorted(INDICATORS), 2))
    return column_correlations(
        normalise_missing_values(countries), [], pairs, ("indicator_a", "indicator_b")
    )


def outcome_correlations(joined: DataFrame) -> DataFrame:
    """Correlate each indicator with the case rate and the death rate, per continent."""
    pairs = list(product(INDICATORS, (RATE, DEATH_RATE)))
    return column_correlations(joined, ["continent"], pairs, ("indicator", "outcome"))


def rate_rank_correlations(joined: DataFrame) -> DataFrame:
    """Compute the correlation report on ranks, for robustness to corrupt decimals and outliers."""
    features = {
        f"{label}_rank_correlation": name for label, name in FEATURE_BY_LABEL.items()
    }
    return rank_correlations(joined, ["continent"], RATE, features, "country_count")


def rate_regression(joined: DataFrame) -> DataFrame:
    """Fit a linear regression of case rate on development index, GDP and density, per continent."""
    features = {
        f"{label}_coefficient": name for label, name in FEATURE_BY_LABEL.items()
    }
    return group_regression(
        valid_rows(joined), ["continent"], RATE, features, MIN_REGRESSION_ROWS
    )


def band_subtotals(joined: DataFrame) -> DataFrame:
    """Compute the HDI band report by continent and band, with subtotals and a grand total.

    ``level`` distinguishes subtotal nulls from the group of rows whose continent is null.
    """
    level = lit(["both", "continent", "band", "total"])[grouping_id().cast("int")]
    row_count = Summaries(joined).row_count()
    return (
        drop_incomplete_rows(joined, [HDI])
        .withColumn("hdi_category", hdi_band(col(HDI)))
        .cube("continent", "hdi_category")
        .agg(
            level.alias("level"),
            row_count.alias("countries"),
            *mean_aggregates(joined, BAND_MEANS),
        )
        .select("level", "continent", "hdi_category", "countries", *BAND_MEANS)
    )


def estimate_distinct_locations(joined: DataFrame) -> DataFrame:
    """Estimate each continent's distinct location count, per download month and overall."""
    with_month = joined.withColumn("fetch_month", utc_month("fetched_at"))
    return distinct_estimates(
        with_month, ["continent"], "fetch_month", "location", "approx_locations"
    )


def estimate_rate_quantiles(joined: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 case rate per continent."""
    return quantile_estimates(
        joined, ["continent"], RATE, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def find_frequent_locations(cases: DataFrame, support: float = 0.01) -> DataFrame:
    """Find high-frequency locations, which skew reports based on row counts."""
    return frequent_values(cases.filter("location <> ''"), "location", support)
