"""Small helpers for composing column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce, wraps
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, get, lit, transform

T = TypeVar("T")


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal from one JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and block predicate pushdown so downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the definition of every column the
    filter references, which would repeat all the text matching behind a label. It does not do so
    for a generator's output, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, value).withColumn(
        name, expr(f"explode(array(`{name}`))")
    )


def built_once(builder: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder by SparkContext and hashable arguments, such as a rule set.

    Each expression node requires a JVM call, so a stream would otherwise repeat the same
    thousand calls for every micro-batch. Only unevaluated expressions are cached, never data.
    """

    @lru_cache(maxsize=64)
    def build_cached(context: SparkContext, *args: Hashable) -> T:
        return builder(*args)

    @wraps(builder)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
