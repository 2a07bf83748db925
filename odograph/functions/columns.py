"""Column helpers for sorting, aggregation, rounding and null handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct, when

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def sort_key(*cols: ColumnOrName) -> Column:
    """Build a composite sort key that orders by ``cols``, ascending with nulls last."""
    fields = []
    for index, col in enumerate(cols):
        fields += [
            isnull(col).alias(f"null_{index}"),
            to_column(col).alias(f"value_{index}"),
        ]
    return struct(*fields)


def first_by(order_by: Sequence[ColumnOrName], *cols: ColumnOrName) -> Column:
    """Aggregate to a struct of ``cols`` from the group's first row by ``order_by``, keeping nulls.

    The sort key is the struct's first field, so ``min`` can combine the results of several groups.
    """
    return F.min(struct(sort_key(*order_by).alias("_order"), *cols))


def is_finite(col: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(col) < float("inf")


def round_scaled(col: ColumnOrName, decimals: int) -> Column:
    """Scale the double, round half away from zero and scale back.

    Unlike ``round(col, decimals)``, which uses the double's shortest decimal representation,
    this rounds the binary value: 1809 / 3600 is just under 0.5025 and rounds to 0.502.
    """
    scale = 10.0**decimals
    return F.round(to_column(col) * scale) / scale


def total(col: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``col`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_col = to_column(col) if where is None else when(where, to_column(col))
    return coalesce(F.sum(filtered_col), lit(0))


def zero_if_null(*names: str) -> list[Column]:
    """Coalesce the named columns to 0, e.g. for unmatched rows after an outer join."""
    return [coalesce(name, lit(0)).alias(name) for name in names]
