"""Numeric validation and parsing helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    isnull,
    shiftright,
    size,
    sort_array,
    translate,
    when,
)


def is_finite(number: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(number) < math.inf


def is_storable(number: Column | str) -> Column:
    """Check whether a value is valid for the price store: a finite number or null."""
    return isnull(number) | is_finite(number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse ``2048.75`` or ``2'048,75`` (apostrophe as thousands separator, decimal comma)."""
    return translate(text, ",'", ".").try_cast("double")


def exceeds_tolerance(value: Column, baseline: Column, tolerance: float) -> Column:
    """Check whether ``value`` differs from ``baseline`` by more than the relative ``tolerance``."""
    return F.abs(value - baseline) > tolerance * F.abs(baseline)


def array_median(numbers: Column) -> Column:
    """Return the median of a small array without nulls, averaging the middle two for even sizes."""
    sorted_numbers = sort_array(numbers)
    count = size(numbers)
    lower = get(sorted_numbers, shiftright(count - 1, 1))
    upper = get(sorted_numbers, shiftright(count, 1))
    return lower / 2 + upper / 2
