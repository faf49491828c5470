"""Data cleaning expressions that return null for missing or malformed values and never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from epilake.functions.literals import quoted

# Match the full string, allowing surrounding spaces. Possessive quantifiers keep matching linear.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_PLAIN_INTEGRAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.0*+)? *+\z"


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return expr(f"nullif({quoted(col_name)}, '')")


def non_finite_to_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a floating-point column with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return expr(
        f"if(abs({quoted(col_name)}) < double('Infinity'), {quoted(col_name)}, NULL)"
    )


def parse_double(col_name: str) -> Column:
    """Parse a string column as a finite double.

    Surrounding spaces, a sign, a decimal point and an exponent are allowed. A plain cast would also
    accept ``NaN``, ``1d`` and ``0x1p3``.
    """
    col_sql = quoted(col_name)
    parsed_sql = f"if({col_sql} RLIKE r'{DECIMAL_PATTERN}', double({col_sql}), NULL)"
    return expr(
        f"nullif(nullif({parsed_sql}, double('Infinity')), double('-Infinity'))"
    )


def parse_bigint(col_name: str) -> Column:
    """Parse a string as a bigint if it is integral and in range: ``57``, ``57.0``, ``5.7E1``.

    A double is exact only up to 2**53, so the check runs on the string: a number is integral if
    rounding preserves all its significant digits.
    """
    col_sql = quoted(col_name)
    digits = f"trim(BOTH '0' FROM regexp_replace({col_sql}, '[eE].*|[^0-9]', ''))"
    rounded = f"try_cast(try_cast({col_sql} AS DECIMAL(19, 0)) AS BIGINT)"
    return expr(f"""
        CASE
          WHEN {col_sql} RLIKE r'{_PLAIN_INTEGRAL_PATTERN}'
            THEN try_cast(substring_index({col_sql}, '.', 1) AS BIGINT)
          WHEN {col_sql} IS NULL OR {col_sql} NOT RLIKE r'{DECIMAL_PATTERN}' THEN NULL
          WHEN {digits} = '' THEN 0
          WHEN abs(double({col_sql})) >= 1
            THEN get(filter(array({rounded}), _n -> trim(BOTH '-0' FROM string(_n)) = {digits}), 0)
        END
    """)
