"""Column expressions for latent vectors and their model runs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, width: int) -> Column:
    """Compute the double-precision dot product of two array columns of at most `width` elements.

    Returns null if either array is null. The sum is unrolled because higher-order array functions do not support
    code generation.
    """
    terms = (
        f"coalesce(double(get(`{left}`, {i})) * get(`{right}`, {i}), 0D)"
        for i in range(width)
    )
    return F.when(
        F.col(left).isNotNull() & F.col(right).isNotNull(),
        F.expr(" + ".join(terms) or "0D"),
    )


def norm(vector: Column) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def is_nonzero(vector: Column) -> Column:
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def pad_vector(vector: Column, width: int) -> Column:
    """Zero-pad the vector to `width` elements, so runs with different ranks fit in one matrix."""
    return F.concat(
        vector, F.array_repeat(F.lit(0).cast("float"), width - F.size(vector))
    )


def lookup_by_run_id(
    values_by_run: Mapping[str, object], value_type: str = "bigint"
) -> Column:
    """Look up the value for the row's run_id."""
    literals = (F.lit(item) for entry in values_by_run.items() for item in entry)
    return F.try_element_at(
        F.create_map(*literals).cast(f"map<string, {value_type}>"), F.col("run_id")
    )


def explode_run_ids(run_ids: Iterable[str]) -> Column:
    """Explode each row into one row per run, identified by a run_id column."""
    return F.explode(F.array(*map(F.lit, run_ids)).cast("array<string>")).alias(
        "run_id"
    )
