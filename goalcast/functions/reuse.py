"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator to block predicate pushdown. Use it for a parsed value that is referenced often.

    When Catalyst pushes a filter below a projection, it inlines the projected expression into the filter
    once per reference. Filters on a generator's output stay above the generator.
    """
    return F.explode(F.array(value))
