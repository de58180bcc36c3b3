"""Array expressions over list columns: map, filter, zip, flatten and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col_of

# Exact type for summing money held as double: sums of decimals do not depend on
# the order in which partitions are combined.
MONEY = "decimal(38,6)"


def or_empty(c: Column, element_type: str) -> Column:
    """A null list becomes an empty list of ``element_type``."""
    return F.coalesce(c, F.array().cast(f"array<{element_type}>"))


def field_of(items, name: str) -> Column:
    """The ``name`` field of every struct in a list, in order."""
    return F.transform(col_of(items), lambda x: x[name])


def fold_sum(values, zero=0.0) -> Column:
    """Sum of the non-null elements, left to right; ``zero`` for none."""
    return F.aggregate(col_of(values), F.lit(zero), lambda acc, x: acc + F.coalesce(x, F.lit(zero)))


def fold_product(values) -> Column:
    """Product of the non-null elements, left to right; 1 for none."""
    return F.aggregate(col_of(values), F.lit(1.0), lambda acc, x: acc * F.coalesce(x, F.lit(1.0)))


def money_sum(values) -> Column:
    """Exact sum of the non-null elements of a list of doubles, as ``decimal(38,6)``."""
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(
        F.coalesce(col_of(values), F.array().cast("array<double>")),
        zero,
        lambda acc, x: (acc + F.coalesce(x.cast(MONEY), zero)).cast(MONEY),
    )


def zip_map(left, right, fn) -> Column:
    """Element-wise ``fn`` over two lists, stopping at the shorter one."""
    left, right = col_of(left), col_of(right)
    n = F.least(F.size(left), F.size(right))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 1, n), fn)
