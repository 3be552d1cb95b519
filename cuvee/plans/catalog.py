"""The named queries by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuvee.plans import line_queries, run_queries, sample_queries

Query = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Query]:
    names = [n for n in dir(module) if not n.startswith("_") and n.islower()]
    found = {}
    for name in names:
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "folder") and code.co_argcount == 2:
                found[name] = fn
    return found


def named_queries() -> dict[str, Query]:
    """Every query function ``f(spark, folder)`` of the plans modules, by name."""
    out: dict[str, Query] = {}
    for module in (line_queries, sample_queries, run_queries):
        out.update(_public(module))
    return out
