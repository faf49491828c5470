"""Column expressions for parsing CSV lines and serializing JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from epilake.functions.literals import quoted

# A field is either fully quoted, with inner quotes doubled, or has no quotes. The quantifiers are
# possessive, so matching takes linear time and constant stack space on lines of any length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_csv_line(col_name: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed.

    ``from_csv`` would parse a malformed line permissively instead of flagging it.
    """
    line = quoted(col_name)
    return expr(rf"""
        CASE
          WHEN NOT contains({line}, '"') THEN split({line}, ',')
          WHEN {line} RLIKE r'\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z'
            THEN regexp_extract_all(concat({line}, ','), r'({_CSV_FIELD_PATTERN}),', 1)
        END
    """)


def get_csv_field(fields_col: str, index: int) -> Column:
    """Return an unquoted ``split_csv_line`` field by 0-based index, or null if empty or missing."""
    field = f"get({quoted(fields_col)}, {index})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")


def to_json_record(col_names: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object in which every value is a string or null."""
    string_cols = [
        expr(f"string({quoted(name)}) AS {quoted(name)}") for name in col_names
    ]
    return to_json(struct(*string_cols), {"ignoreNullFields": "false"})
