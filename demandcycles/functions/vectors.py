"""Arithmetic on arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))
