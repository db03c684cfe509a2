"""Caching for column expressions that are expensive to build."""

import functools
from collections.abc import Callable
from typing import ParamSpec, TypeVar

from pyspark.sql.utils import get_active_spark_context

P = ParamSpec("P")
T = TypeVar("T")


def built_once(build: Callable[P, T]) -> Callable[P, T]:
    """Cache the expression returned by ``build``, keyed by its arguments and the Spark context.

    Every ``Column`` operation is a JVM call, and the parsing rules make hundreds of them. Columns
    are immutable, so the cached expression can be reused across query plans and micro-batches.
    """

    @functools.lru_cache(maxsize=64)
    def cached_build(_context, *args, **kwargs):
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
