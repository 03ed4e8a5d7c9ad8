"""Small helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(lambda acc, condition: acc & condition, conditions, F.lit(True))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null maps to ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def pushdown_barrier(*columns: ColumnOrName) -> Column:
    """Wrap columns for a ``select`` so they are evaluated once per row at that point in the plan.

    Spark pushes downstream filters through a plain projection, which evaluates an expensive column twice.
    Wrapping the columns in a generator blocks this predicate pushdown.
    """
    return F.inline(F.array(F.struct(*columns)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    An expression referenced inside an array lambda is otherwise recomputed for every element, which makes
    the cost quadratic in the trail length.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]
