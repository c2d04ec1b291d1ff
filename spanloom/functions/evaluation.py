"""Helpers that prevent Spark from re-evaluating expensive expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def let(*, result: str, **values: str) -> str:
    """Bind each of `values` to its name in SQL, evaluated once; later ones may use earlier ones.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive value would be
    recomputed for every array element. Aggregating an empty array passes its initial value through.
    """
    for name, value in reversed(values.items()):
        result = (
            f"aggregate(array(), {value}, ({name}, _) -> {name}, {name} -> {result})"
        )
    return result


def evaluate_once(value: Column) -> Column:
    """Add an optimisation barrier so `value` is evaluated once. Use only as a top-level column.

    The optimiser inlines column expressions into downstream filters, and Python UDFs wherever their
    result is used. It does not inline through a generator, even one that emits a single row.
    """
    return explode(array(value))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts; Spark parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)
