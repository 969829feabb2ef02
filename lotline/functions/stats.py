"""Aggregate expressions that stay defined where plain SQL would raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-null; null when undefined.

    ``corr`` raises a division-by-zero error for a constant column under ANSI mode;
    this form gives null instead (zero variance or fewer than two pairs) and is
    clipped to [-1, 1] against rounding."""
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def pairs(y: Column, x: Column) -> Column:
    """Rows where both values are non-null."""
    return F.regr_count(y, x)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that null-skipping aggregates and coalesce treat both alike."""
    return F.nanvl(c, F.lit(None).cast("double"))
