"""Reuse of column expressions that do not depend on the data.

Column expressions name columns but belong to no DataFrame, so a list built once can be
used by every query in the same Spark context.  Building the wide projections of the
panel anew for each query costs thousands of calls into the JVM.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")


def cache_per_context(build: Callable[[], T]) -> Callable[..., T]:
    """Call ``build`` once per Spark session's JVM context and keep the result.

    The argument is a SparkSession.  A session without a JVM context of its own (a remote
    client) gets a fresh build each time.
    """
    built: dict[int, T] = {}

    @functools.wraps(build)
    def get(spark) -> T:
        try:
            key = id(spark.sparkContext._jsc)
        except Exception:
            return build()
        if key not in built:
            built[key] = build()
        return built[key]

    return get
