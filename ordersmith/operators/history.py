"""Every state that the rows of a changed table had, with the time during which it held.

What holds after a change depends on all earlier changes of the same key.  It is carried forward
in blocks of time: each block keeps what its last change left, those few rows pass it on, and the
changes inside a block are then followed on their own.  A key with a large share of all changes is
thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions.dates import epoch_micros
from ordersmith.operators.warehouse import normalised_changes

#: Length of a time block in microseconds: a day.
BLOCK = 86_400_000_000
START = -(1 << 62)


def carry_forward(
    rows: DataFrame, key: str, order: Column, block: Column, columns: Sequence[str], inclusive: bool
) -> DataFrame:
    """``rows`` with ``last_<c>``: the latest non-null value of c in the rows of the key so far.

    ``order`` is unique within a key, and ``block`` never falls as it rises.  Unless ``inclusive``,
    a row's own value doesn't count.
    """
    placed = rows.withColumns({"_order": order, "_block": block})
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("_order", c))).getField(c).alias(f"_end_{c}") for c in columns
    ]
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(key, "_block")
        .agg(*latest)
        .select(key, "_block", *(F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in columns))
    )
    inside = (
        Window.partitionBy(key, "_block")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    followed = placed.withColumns({f"last_{c}": F.last(c, ignorenulls=True).over(inside) for c in columns})
    return followed.join(carried, [key, "_block"]).select(
        *rows.columns, *(F.coalesce(f"last_{c}", f"_in_{c}").alias(f"last_{c}") for c in columns)
    )


def state_history(
    base: DataFrame,
    changes: DataFrame,
    key: str = "sno",
    values: Sequence[str] = ("name", "city"),
    time_column: str = "changed_at",
    id_column: str = "change_id",
) -> DataFrame:
    """Each longest span in which a key is present with unchanged values.

    Changes have the meaning and order that ``apply_changes`` gives them.  Of a key's changes at
    one moment only the last state counts.  Columns: key, valid_from (null for the state that the
    table starts with), valid_to (exclusive; null if it still holds) and the values.
    """
    log = normalised_changes(changes)
    start = base.select(
        key,
        F.lit("INSERT").alias("op"),
        *values,
        F.lit(None).cast(log.schema[time_column].dataType).alias(time_column),
        F.lit(START).alias(id_column),
    )
    # wrapped, so that a value set to null is still the latest one
    given = {
        f"set_{v}": F.when((F.col("op") != "UPDATE") | F.col(v).isNotNull(), F.struct(F.col(v).alias("value")))
        for v in values
    }
    events = log.unionByName(start, allowMissingColumns=True).select(
        key,
        time_column,
        F.struct(F.coalesce(epoch_micros(time_column), F.lit(START)).alias("at"), F.col(id_column).alias("id")).alias("order"),
        F.when(F.col("op") != "UPDATE", F.col("op") == "INSERT").alias("present"),
        *(c.alias(name) for name, c in given.items()),
    )

    def day(order: Column) -> Column:
        return F.floor(order["at"] / BLOCK)

    order = F.col("order")
    known = carry_forward(events, key, order, day(order), ["present", *given], inclusive=True)
    state = F.when(F.col("last_present"), F.struct(*(F.col(f"last_set_{v}.value").alias(v) for v in values)))
    moments = (
        known.withColumn("state", F.struct(state.alias("row")))
        .groupBy(key, time_column)
        .agg(F.max("order").alias("order"), F.max_by("state", "order").alias("state"))
    )
    before = carry_forward(moments, key, order, day(order), ["state"], inclusive=False)
    changed = before.where(~F.col("state.row").eqNullSafe(F.col("last_state.row"))).drop("last_state")
    # the same, backwards in time, finds when the next state began
    backwards = F.struct((-order["at"]).alias("at"), (-order["id"]).alias("id"))
    spans = carry_forward(changed, key, backwards, day(backwards), [time_column], inclusive=False)
    return spans.where(F.col("state.row").isNotNull()).select(
        key,
        F.col(time_column).alias("valid_from"),
        F.col(f"last_{time_column}").alias("valid_to"),
        *(F.col(f"state.row.{v}").alias(v) for v in values),
    )
