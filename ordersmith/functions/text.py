"""Status and free-text expressions used across the order jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of a finished order, compared exactly as stored.
FINISHED_STATUSES = ("COMPLETE", "CLOSED")

# Status -> action classes of the order desk; anything else, null included, is "Risky".
NO_ACTION_STATUSES = ("CLOSED", "COMPLETE")
PENDING_ACTION_STATUSES = ("ON_HOLD", "PAYMENT_REVIEW", "PENDING", "PENDING_PAYMENT", "PROCESSING")

# Theme rules for book descriptions, tried in this order; the first word found wins.
BOOK_THEMES = (
    ("love", "Love_Theme"),
    ("hate", "Hate_Theme"),
    ("happy", "Happiness_Theme"),
    ("anger", "Anger_Theme"),
    ("horror", "Horror_Theme"),
    ("death", "Criminal_Theme"),
    ("detective", "Mystery_Theme"),
)
OTHER_THEME = "Other_Themes"


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def standard_status(col: str | Column) -> Column:
    """Trimmed, upper case, inner spaces as underscores ('pending payment' -> PENDING_PAYMENT)."""
    return F.translate(F.upper(F.trim(_col(col))), " ", "_")


def status_action(col: str | Column) -> Column:
    c = _col(col)
    return (
        F.when(c.isin(*NO_ACTION_STATUSES), F.lit("No Action"))
        .when(c.isin(*PENDING_ACTION_STATUSES), F.lit("Pending Action"))
        .otherwise(F.lit("Risky"))
    )


def first_theme(
    col: str | Column,
    rules: Sequence[tuple[str, str]] = BOOK_THEMES,
    fallback: str = OTHER_THEME,
) -> Column:
    """Label of the first rule whose word occurs in the text (case-sensitive substring)."""
    c = _col(col)
    label: Column | None = None
    for word, name in rules:
        cond = F.coalesce(c.contains(word), F.lit(False))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return F.lit(fallback) if label is None else label.otherwise(F.lit(fallback))


def decimal_price(col: str | Column) -> Column:
    """Price text as a decimal number; empty, 'N/A' and other non-numbers give null."""
    return F.trim(_col(col)).try_cast("decimal(38,10)")
