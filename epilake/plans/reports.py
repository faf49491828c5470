"""Definitions of the seven published reports: input columns, transformations and output paths."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from epilake.functions.measures import band
from epilake.operators.aggregates import group_profile, mean_and_max, weighted_mean
from epilake.operators.columns import drop_incomplete_rows, present
from epilake.operators.correlation import group_correlations
from epilake.operators.ordering import descending_sort_keys, top_k
from epilake.operators.scaling import WEIGHT
from epilake.operators.summaries import statistic_column_name, summarise
from epilake.schemas import (
    BIGINT,
    DEATH_RATE,
    DOUBLE,
    FEATURE_BY_LABEL,
    FEATURES,
    GDP,
    HDI,
    INT,
    RATE,
    TEXT,
    schema_of,
)

# Human Development Index (HDI) category labels by lower bound, and the label below all bounds.
HDI_BANDS = {
    0.8: "Very High HDI (≥0.8)",
    0.7: "High HDI (0.7-0.8)",
    0.55: "Medium HDI (0.55-0.7)",
}
LOWEST_HDI_BAND = "Low HDI (<0.55)"

BAND_MEANS = {f"avg_{RATE}": RATE, "avg_deaths_per_million": DEATH_RATE}
_CLUSTER_MEANS = {
    **{f"avg_{label}": feature for label, feature in FEATURE_BY_LABEL.items()},
    f"avg_{RATE}": RATE,
}

_SUMMARY_MEASURES = ("total_cases", "total_deaths", "population", RATE)
_TOP_COLUMNS = ("location", "continent", "total_cases", "population", RATE)


def hdi_band(hdi: Column) -> Column:
    """Map an HDI value to its category label."""
    return band(hdi, HDI_BANDS, LOWEST_HDI_BAND)


def summarize_by_hdi_category(joined: DataFrame) -> DataFrame:
    """Compute counts, means and maxima per continent and HDI category.

    The result has at most a few dozen rows, regardless of input size. Missing columns are skipped.
    """
    group_keys = present(joined, ["continent"])
    measures = present(joined, [*_SUMMARY_MEASURES, DEATH_RATE, HDI])
    if HDI in measures:
        categorized = joined.withColumn("_band", hdi_band(col(HDI)))
        # Use the maximum HDI, as rounding can push the mean below the category's lower bound.
        max_hdi = col(statistic_column_name("max", HDI))
        summaries = summarise(categorized, [*group_keys, "_band"], measures).withColumn(
            HDI, max_hdi
        )
    else:
        summaries = summarise(joined, group_keys, measures)
    unused_columns = [
        statistic_column_name(stat, name)
        for stat in ("sum", "min", "var_pop")
        for name in measures
    ]
    return summaries.drop("_band", *unused_columns)


def top_rows_by_cases(df: DataFrame) -> DataFrame:
    """Return the top ten rows by total cases, breaking ties by location in ascending order."""
    return top_k(df, "total_cases", tie_break="location", k=10)


def continent_stats(joined: DataFrame) -> DataFrame:
    """Count rows per continent. A location is counted once for each of its reports."""
    counts = group_profile(
        drop_incomplete_rows(joined, ["continent"]), ["continent"], "countries"
    )
    return counts.orderBy(descending_sort_keys("countries", "continent"))


def numeric_summary(joined: DataFrame) -> DataFrame:
    """Count rows and compute the mean and max of cases, deaths, population and rate, if present."""
    return mean_and_max(joined, present(joined, _SUMMARY_MEASURES))


def top_countries(joined: DataFrame) -> DataFrame:
    """Return the top ten rows by total cases. A location can appear more than once."""
    return top_rows_by_cases(joined.select(*_TOP_COLUMNS))


def correlation_analysis(joined: DataFrame) -> DataFrame:
    """Compute the correlations of HDI, GDP and density with the case rate per continent."""
    features = {
        f"{label}_cases_correlation": name for label, name in FEATURE_BY_LABEL.items()
    }
    means = {"avg_hdi": HDI, "avg_gdp": GDP}
    correlations = group_correlations(
        joined, ["continent"], RATE, features, "country_count", means
    )
    return correlations.orderBy(
        descending_sort_keys("hdi_cases_correlation", "continent")
    )


def hdi_analysis(joined: DataFrame) -> DataFrame:
    """Compute the row count, mean case rate and mean deaths per million for each HDI category."""
    category = hdi_band(col(HDI)).alias("hdi_category")
    category_stats = group_profile(
        drop_incomplete_rows(joined, [HDI]), [category], "countries", BAND_MEANS
    )
    return category_stats.orderBy(descending_sort_keys(f"avg_{RATE}", "hdi_category"))


def clusters(labelled: DataFrame) -> DataFrame:
    """Return each clustered row with its cluster assignment."""
    return labelled.select("location", "continent", "cluster", HDI, GDP, RATE)


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Aggregate weighted points per cluster: row count, unscaled feature means, mean case rate."""
    means = [
        weighted_mean(column, WEIGHT).alias(name)
        for name, column in _CLUSTER_MEANS.items()
    ]
    cluster_stats = labelled.groupBy("cluster").agg(
        F.sum(WEIGHT).alias("countries"), *means
    )
    return cluster_stats.orderBy("cluster")


@dataclass(frozen=True)
class Report:
    """The definition of a published report.

    ``build`` takes the joined rows or, if ``clustered`` is set, points with a ``cluster`` column.
    The four aggregate-only reports also accept the output of ``trusted.join_location_summaries``.
    If ``banded`` is set, the coarser output of ``summarize_by_hdi_category`` is also sufficient.
    If ``narrows`` is set, the report uses the available input columns; otherwise all are required.
    If ``grows`` is set, the output scales with the input and is written by multiple tasks instead
    of as a single file.
    """

    name: str
    section: str
    build: Callable[[DataFrame], DataFrame]
    inputs: Sequence[str]
    schema: StructType
    clustered: bool = False
    narrows: bool = False
    grows: bool = False
    banded: bool = False

    @property
    def folder(self) -> str:
        """The report's output folder, relative to the refined zone."""
        return f"{self.section}/{self.name}"

    def missing_inputs(self, columns: Sequence[str]) -> tuple[str, ...]:
        """Return the missing input columns that prevent the report from being built."""
        missing = tuple(name for name in self.inputs if name not in columns)
        return () if self.narrows and len(missing) < len(self.inputs) else missing


CONTINENT_STATS = Report(
    "continent_stats",
    "descriptive",
    continent_stats,
    inputs=("continent",),
    schema=schema_of(continent=TEXT, countries=BIGINT),
    banded=True,
)
NUMERIC_SUMMARY = Report(
    "numeric_summary",
    "descriptive",
    numeric_summary,
    inputs=_SUMMARY_MEASURES,
    schema=schema_of(
        total_records=BIGINT,
        avg_total_cases=DOUBLE,
        max_total_cases=BIGINT,
        avg_total_deaths=DOUBLE,
        max_total_deaths=BIGINT,
        avg_population=DOUBLE,
        max_population=BIGINT,
        avg_cases_per_thousand=DOUBLE,
        max_cases_per_thousand=DOUBLE,
    ),
    narrows=True,
    banded=True,
)
TOP_COUNTRIES = Report(
    "top_countries",
    "exploratory",
    top_countries,
    inputs=_TOP_COLUMNS,
    schema=schema_of(
        location=TEXT,
        continent=TEXT,
        total_cases=BIGINT,
        population=BIGINT,
        cases_per_thousand=DOUBLE,
    ),
)
CORRELATION_ANALYSIS = Report(
    "correlation_analysis",
    "exploratory",
    correlation_analysis,
    inputs=("continent", *FEATURES, RATE),
    schema=schema_of(
        continent=TEXT,
        hdi_cases_correlation=DOUBLE,
        gdp_cases_correlation=DOUBLE,
        density_cases_correlation=DOUBLE,
        country_count=BIGINT,
        avg_hdi=DOUBLE,
        avg_gdp=DOUBLE,
    ),
)
HDI_ANALYSIS = Report(
    "hdi_analysis",
    "exploratory",
    hdi_analysis,
    inputs=(HDI, RATE, DEATH_RATE),
    schema=schema_of(
        hdi_category=TEXT,
        countries=BIGINT,
        avg_cases_per_thousand=DOUBLE,
        avg_deaths_per_million=DOUBLE,
    ),
    banded=True,
)
CLUSTERS = Report(
    "clusters",
    "advanced",
    clusters,
    inputs=("location", "continent", *FEATURES, RATE),
    schema=schema_of(
        location=TEXT,
        continent=TEXT,
        cluster=INT,
        human_development_index=DOUBLE,
        gdp_per_capita=DOUBLE,
        cases_per_thousand=DOUBLE,
    ),
    clustered=True,
    grows=True,
)
CLUSTER_SUMMARY = Report(
    "cluster_summary",
    "advanced",
    cluster_summary,
    inputs=(*FEATURES, RATE),
    schema=schema_of(
        cluster=INT, countries=BIGINT, **dict.fromkeys(_CLUSTER_MEANS, DOUBLE)
    ),
    clustered=True,
)

REPORTS = (
    CONTINENT_STATS,
    NUMERIC_SUMMARY,
    TOP_COUNTRIES,
    CORRELATION_ANALYSIS,
    HDI_ANALYSIS,
    CLUSTERS,
    CLUSTER_SUMMARY,
)


class UnknownReportError(ValueError):
    """Raised when a name does not exactly match any report."""

    def __init__(self, name: str):
        self.valid_names = sorted(report.name for report in REPORTS)
        super().__init__(
            f"Unknown report {name!r}; valid names: {', '.join(self.valid_names)}"
        )


def get_report(name: str) -> Report:
    """Look up a report by its exact name."""
    for report in REPORTS:
        if report.name == name:
            return report
    raise UnknownReportError(name)
