"""Array helpers shared by the other column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``func`` references it in lambdas or branches."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def size_or_zero(array: ColumnOrName) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def contains_all(array: ColumnOrName, required: ColumnOrName) -> Column:
    return F.forall(required, lambda element: F.array_contains(array, element))


def multiset_intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the elements common to two arrays, using each element's minimum multiplicity.

    Uses a sort-merge to stay O(n log n) on long texts. Returns 0 if either array is null.
    """

    def merge(arrays: Column) -> Column:
        first, second = arrays["first"], arrays["second"]

        def advance(state: Column, _: Column) -> Column:
            i, j = state["i"], state["j"]
            a, b = F.get(first, i), F.get(second, j)
            next_state = F.struct(
                (i + (a <= b).cast("int")).alias("i"),
                (j + (a >= b).cast("int")).alias("j"),
                (state["common"] + (a == b).cast("int")).alias("common"),
            )
            return F.when(a.isNull() | b.isNull(), state).otherwise(next_state)

        initial_state = F.expr("named_struct('i', 0, 'j', 0, 'common', 0)")
        steps = F.array_repeat(F.lit(0), size_or_zero(first) + size_or_zero(second))
        return F.aggregate(steps, initial_state, advance)["common"]

    sorted_arrays = F.struct(
        F.sort_array(left).alias("first"), F.sort_array(right).alias("second")
    )
    return evaluate_once(sorted_arrays, merge)
