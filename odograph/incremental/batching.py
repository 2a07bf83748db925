"""Helpers for naming batches, splitting a backlog into batches and finding a batch's dates."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit


def generate_batch_name(prefix: str) -> str:
    """Generate a unique name for an idempotent batch, which needs no replay detection."""
    return f"{prefix}-{uuid.uuid4().hex}"


def batch_number(df: DataFrame, order_by: Column, num_batches: int) -> Column:
    """Assign rows to batches 0 to ``num_batches`` - 1 by quantiles of a numeric ``order_by``."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    order_df = df.select(order_by.alias("order"))
    boundaries = (
        order_df.approxQuantile("order", probabilities, 0.001) if probabilities else []
    )
    return sum(((order_by > boundary).cast("int") for boundary in boundaries), lit(0))


def split_into_batches(
    df: DataFrame, order_by: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into similarly sized batches by `batch_number`, earliest first."""
    batch_col = batch_number(df, order_by, num_batches)
    return [df.filter(batch_col == index) for index in range(num_batches)]


def collect_date_ids(df: DataFrame) -> list[int]:
    """Collect the distinct ``date_id`` values for partition pruning; at most one per day."""
    return df.agg(collect_set("date_id")).first()[0]
