"""Derived clinical and billing columns of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands, right-closed: (lower exclusive, upper inclusive, label).
AGE_BANDS = [
    (0, 30, "18-30"),
    (30, 45, "31-45"),
    (45, 60, "46-60"),
    (60, 75, "61-75"),
    (75, 120, "75+"),
]

# Conditions counted as chronic; matched exactly, case and spaces included.
CHRONIC_CONDITIONS = ["Diabetes", "Hypertension", "CHF", "COPD"]

# Threshold, in days, from which a stay counts as long.
LONG_STAY_DAYS = 7


def age_group(age: Column, bands=AGE_BANDS) -> Column:
    """Band label of an age; null for a null age or an age outside every band."""
    expr = None
    for low, high, label in bands:
        cond = (age > low) & (age <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def is_chronic(condition: Column, conditions=CHRONIC_CONDITIONS) -> Column:
    """True only for an exact chronic condition name; a null condition is false."""
    return F.coalesce(condition.isin(list(conditions)), F.lit(False))


def month_key(date: Column) -> Column:
    """Calendar month of a date as 'yyyy-MM'; null for a null date."""
    return F.date_format(date, "yyyy-MM")


def denial_flag(approved: Column) -> Column:
    """1 for a denied claim, 0 for an approved one, null when unknown."""
    return F.when(approved, F.lit(0)).when(~approved, F.lit(1)).cast("smallint")


def high_los(length_of_stay: Column, days: int = LONG_STAY_DAYS) -> Column:
    """True for stays of `days` or more; null for an unknown stay."""
    return length_of_stay >= F.lit(days)


def cohort_label(flag: Column, yes: str = "Chronic", no: str = "Non-Chronic") -> Column:
    """Display label of a boolean cohort flag; null stays null."""
    return F.when(flag, F.lit(yes)).when(~flag, F.lit(no))
