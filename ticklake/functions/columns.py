"""Helpers for normalizing column arguments and controlling expression evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so the optimizer cannot inline and re-evaluate it."""
    return F.explode(F.array(expr))
