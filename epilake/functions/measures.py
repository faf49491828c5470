"""Rate and binning expressions that return null when the result is undefined."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide, when


def rate(numerator: Column | str, denominator: Column | str, per: int = 1000) -> Column:
    """Return ``numerator / denominator * per``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * per


def band(
    value: Column, labels_by_threshold: Mapping[float, str], default_label: str
) -> Column:
    """Return the label of the highest threshold that ``value`` meets or exceeds.

    Values below all thresholds get ``default_label``. Null stays null.
    """
    label = when(value.isNull(), None)
    for threshold in sorted(labels_by_threshold, reverse=True):
        label = label.when(value >= threshold, labels_by_threshold[threshold])
    return label.otherwise(default_label)


def is_integral(value: Column) -> Column:
    """Check whether a double has no fractional part."""
    return rint(value) == value
