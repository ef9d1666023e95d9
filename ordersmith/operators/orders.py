"""Order header selections shared by the order jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.text import FINISHED_STATUSES


def unique_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id.

    Order rows that share an order id are exact copies, so keeping any one of them per id is
    the same as a full-row ``distinct``; grouping on the id alone hash partitions the result by
    order id, which a following join on that key reuses without another exchange.
    """
    cols = list(columns) if columns else orders.columns
    if "order_id" not in cols:
        cols = ["order_id", *cols]
    return orders.select(*cols).dropDuplicates(["order_id"])


def with_statuses(orders: DataFrame, statuses: Sequence[str] = FINISHED_STATUSES) -> DataFrame:
    """Orders whose status equals one of ``statuses`` exactly (case and spaces matter)."""
    return orders.where(F.col("order_status").isin(*statuses))
