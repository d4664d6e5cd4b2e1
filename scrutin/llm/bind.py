"""Names for intermediate values inside one column expression."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it.

    The optimizer may write a column's expression into each place that reads it, also into
    the body of an array function, where it would be computed once per element.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: what lies between ASCII white space."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACE[1:], text)
    return F.array_remove(F.split(spaced, " "), "")
