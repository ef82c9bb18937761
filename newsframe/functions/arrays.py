"""Array helpers for per-row computations with higher-order functions."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    A column expression referenced inside a lambda is re-evaluated for every
    array element; binding it first keeps per-row work linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
