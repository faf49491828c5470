"""Helpers for quoting identifiers and building literals in Spark SQL expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of ``data_type``.

    Generated code references the literal instead of inlining it, so a loop that only changes the
    value compiles its plan once.
    """
    return from_json(lit(json.dumps(value)), data_type)


def lookup_literal(
    values: Mapping[int, object], data_type: str, index_col: str
) -> Column:
    """Look up each row's ``index_col`` in ``values``, returning null for missing keys.

    Keys must be small, non-negative integers because they are used as array indices.
    """
    dense_values = [values.get(index) for index in range(max(values, default=-1) + 1)]
    return get(nested_literal(dense_values, f"array<{data_type}>"), index_col)
