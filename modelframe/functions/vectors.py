"""Validation, norms and fingerprints for vector columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframe.functions.arrays import ColumnOrName


def vector_validation_error(vector: ColumnOrName, dimension: int) -> Column:
    """Return the reason a vector cannot be indexed or used as a query, or null if it is valid.

    The reason is the first match among null_vector, wrong_length, null_element and not_finite.
    Lambdas are avoided so that the check supports codegen. It relies on ``array_contains``
    returning null for an absent value only if an element is null, and NaN sorting above infinity.
    """
    infinity = float("inf")
    all_finite = (F.array_max(vector) < infinity) & (F.array_min(vector) > -infinity)
    no_nulls = F.isnotnull(F.array_contains(vector, F.lit(infinity).cast("float")))
    return (
        F.when(F.isnull(vector), "null_vector")
        .when(F.array_size(vector) != dimension, "wrong_length")
        .when(all_finite & no_nulls, F.lit(None))
        .when(F.isnull(F.get(F.sort_array(vector), 0)), "null_element")
        .otherwise("not_finite")
    )


def is_valid_vector(vector: ColumnOrName, dimension: int) -> Column:
    return F.isnull(vector_validation_error(vector, dimension))


def norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean norm, accumulating in double precision."""
    nonzero_values = F.array_remove(vector, F.lit(0.0).cast("float")).cast(
        "array<double>"
    )
    return F.sqrt(F.aggregate(nonzero_values, F.lit(0.0), lambda acc, x: acc + x * x))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a 96-bit hash of the exact values of ``columns``. Fast even on long vectors."""
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    values = [*columns, *map(F.isnull, columns)]
    return F.concat_ws(":", F.hex(F.xxhash64(*values)), F.hex(F.hash(*values)))
