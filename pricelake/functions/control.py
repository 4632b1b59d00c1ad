"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, transform, when


def first_matching_reason(*checks: tuple[Column, str | Column]) -> Column:
    """Return the reason of the first matching ``(condition, reason)`` pair, or null."""
    (condition, reason), *remaining_checks = checks
    result = when(condition, reason)
    for condition, reason in remaining_checks:
        result = result.when(condition, reason)
    return result


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside ``CASE`` branches, so without this a page
    would be stripped or parsed again for every field read from it.
    """
    return transform(array(value), body)[0]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``, or null."""
    return get(F.filter(items, predicate), 0)
