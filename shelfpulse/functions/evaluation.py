"""Helpers that prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value.

    Spark inlines a regular column's expression into every filter that references it, but never
    inlines a generator's output.
    """
    return explode(array(expr))
