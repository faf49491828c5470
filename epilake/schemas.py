"""Input schemas and column names shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

HDI = "human_development_index"
GDP = "gdp_per_capita"
DENSITY = "population_density"
RATE = "cases_per_thousand"
DEATH_RATE = "total_deaths_per_million"
REPORT_DATE = "last_updated_date"

# Feature columns for correlation and clustering, keyed by the short label used in output columns.
FEATURE_BY_LABEL = {"hdi": HDI, "gdp": GDP, "density": DENSITY}
FEATURES = tuple(FEATURE_BY_LABEL.values())

# The indicator columns of the country table, in schema order.
INDICATORS = (
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
)
COUNTRY_NUMERIC_COLUMNS = ("population", *INDICATORS)


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Raw case reports, as downloaded.
CASES = schema_of(
    location=TEXT,
    iso_code=TEXT,
    continent=TEXT,
    last_updated_date=TEXT,
    total_cases=BIGINT,
    total_deaths=BIGINT,
    total_deaths_per_million=DOUBLE,
    total_tests=BIGINT,
    remarks=TEXT,
    fetched_at=TIMESTAMP,
)

# Country dimension table; location is the primary key.
COUNTRIES = schema_of(
    location=TEXT,
    continent=TEXT,
    population=BIGINT,
    **dict.fromkeys(INDICATORS, DOUBLE),
)

# The subset of joined columns that the reports read.
REPORT_INPUTS = schema_of(
    location=TEXT,
    continent=TEXT,
    total_cases=BIGINT,
    total_deaths=BIGINT,
    population=BIGINT,
    **dict.fromkeys([DEATH_RATE, RATE, *FEATURES], DOUBLE),
)

# Indicator file rows staged for loading, with their fields as unparsed strings.
COUNTRY_LINES = schema_of(line_no=BIGINT, **dict.fromkeys(COUNTRIES.names, TEXT))

# Raw lines of an archived case file, and the fields expected in each line.
ARCHIVE_LINES = schema_of(line_id=BIGINT, file_name=TEXT, line_text=TEXT)
ARCHIVE_FIELDS = schema_of(
    location=TEXT,
    iso_code=TEXT,
    continent=TEXT,
    last_updated_date=TEXT,
    total_cases=BIGINT,
    total_deaths=BIGINT,
    total_deaths_per_million=DOUBLE,
)
