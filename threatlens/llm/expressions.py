"""Helpers for column expressions that process entire texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would recompute it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + value_fn(item))
