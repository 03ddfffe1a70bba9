"""Derived loan columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_income(applicant: Column, coapplicant: Column) -> Column:
    """Applicant plus co-applicant income as a double; NULL when either is NULL or NaN."""
    a = applicant.cast("double")
    b = coapplicant.cast("double")
    return F.when(a.isNotNull() & b.isNotNull() & ~F.isnan(a) & ~F.isnan(b), a + b)


def income_ratio(income: Column, amount: Column) -> Column:
    """Income divided by the loan amount; NULL for a zero or missing amount, never an error."""
    return F.try_divide(income.cast("double"), amount.cast("double"))
