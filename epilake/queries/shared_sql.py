"""Shared SQL for the DuckDB reference queries: cleaned-table CTEs and common expressions."""

from epilake.schemas import INDICATORS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite_sql(expr: str) -> str:
    """Return SQL that replaces a non-finite double with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    double_expr = finite_sql(f"try_cast(trim({expr}, ' ') AS DOUBLE)")
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{DECIMAL_PATTERN}') THEN {double_expr} END"


def parse_bigint_sql(expr: str) -> str:
    """Return SQL that parses a string as a BIGINT if it is integral to 18 decimal places."""
    decimal_expr = f"try_cast(trim({expr}, ' ') AS DECIMAL(38, 18))"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{DECIMAL_PATTERN}')
        AND {decimal_expr} = trunc({decimal_expr}) THEN try_cast({decimal_expr} AS BIGINT) END"""


def correlation_sql(x: str, y: str) -> str:
    """Return a Pearson correlation aggregate, null if an input is constant over non-null pairs."""
    return f"""CASE WHEN count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
        AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1 THEN corr({x}, {y}) END"""


def hdi_category_sql(hdi: str) -> str:
    """Return SQL that maps an HDI value to its category."""
    return f"""CASE WHEN {hdi} >= 0.8::DOUBLE THEN 'Very High HDI (≥0.8)'
        WHEN {hdi} >= 0.7::DOUBLE THEN 'High HDI (0.7-0.8)'
        WHEN {hdi} >= 0.55::DOUBLE THEN 'Medium HDI (0.55-0.7)' ELSE 'Low HDI (<0.55)' END"""


def cases_sql(table: str) -> str:
    """Return SQL for case reports with missing values set to null and a parsed ``report_date``."""
    return f"""
    SELECT nullif(location, '') AS location, nullif(iso_code, '') AS iso_code,
           nullif(continent, '') AS continent, nullif(last_updated_date, '') AS last_updated_date,
           total_cases, total_deaths,
           {finite_sql("total_deaths_per_million")} AS total_deaths_per_million,
           total_tests, nullif(remarks, '') AS remarks, fetched_at,
           CASE WHEN regexp_full_match(last_updated_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{1,2}}')
                 AND last_updated_date NOT LIKE '0000%'
                THEN try_strptime(last_updated_date, '%Y/%m/%d')::DATE END AS report_date
    FROM {table}"""


def joined_sql(cases: str, countries: str = "countries") -> str:
    """Return SQL that enriches cleaned case reports with country attributes and the case rate."""
    return f"""
    SELECT c.location, c.report_date AS last_updated_date, c.total_cases, c.total_deaths,
           c.total_deaths_per_million, c.total_tests, c.remarks, c.fetched_at,
           d.* EXCLUDE (location, continent),
           c.total_cases::DOUBLE / nullif(d.population, 0) * 1000 AS cases_per_thousand, d.continent
    FROM {cases} c LEFT JOIN {countries} d ON c.location = d.location"""


def latest_sql(cases: str) -> str:
    """Return SQL that selects the latest cleaned case report for each location."""
    return f"""
    SELECT * FROM {cases} WHERE location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY report_date DESC NULLS LAST,
        fetched_at DESC, total_cases DESC NULLS LAST, total_deaths DESC NULLS LAST) = 1"""


FETCHED_UTC = "make_timestamp(epoch_us(fetched_at))"

HDI_CATEGORY_MEASURES = """count(*) AS countries, avg(rate) AS avg_cases_per_thousand,
    avg(death_rate) AS avg_deaths_per_million"""

ROLLUP_MEASURES = """sum(total_cases)::BIGINT AS total_cases,
    sum(total_deaths)::BIGINT AS total_deaths, avg(cases_per_thousand) AS avg_cases_per_thousand"""

# Shared CTEs that open a WITH clause. DuckDB evaluates only those that a statement references.
WITH_TABLES = f"""
WITH cases AS ({cases_sql("covid_data")}),
download AS ({cases_sql("covid_refresh")}),
countries AS (
    SELECT nullif(location, '') AS location, nullif(continent, '') AS continent, population,
           {", ".join(f"{finite_sql(name)} AS {name}" for name in INDICATORS)}
    FROM country_data),
joined AS ({joined_sql("cases")}),
banded AS (
    SELECT location, continent, cases_per_thousand AS rate, total_deaths_per_million AS death_rate,
           human_development_index AS hdi, {hdi_category_sql("hdi")} AS hdi_category
    FROM joined WHERE hdi IS NOT NULL),
complete AS (
    SELECT *, human_development_index AS hdi, gdp_per_capita AS gdp, population_density AS density
    FROM joined
    WHERE cases_per_thousand IS NOT NULL AND human_development_index IS NOT NULL
      AND gdp_per_capita IS NOT NULL AND population_density IS NOT NULL),
valid AS (SELECT * FROM complete WHERE hdi > 0 AND gdp > 0 AND density > 0)"""

# Extends WITH_TABLES with the parsed indicator file rows and the subset that a load inserts.
WITH_IMPORT = f"""{WITH_TABLES},
imported AS (
    SELECT line_no, nullif(location, '') AS location, nullif(continent, '') AS continent,
           {parse_bigint_sql("population")} AS population,
           {", ".join(f"{parse_double_sql(name)} AS {name}" for name in INDICATORS)}
    FROM country_import),
added AS (
    SELECT * FROM imported
    WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM country_data)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY location))"""
