"""Filters on costly computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """``df.where(cond)`` for a condition on costly computed columns.

    A plain filter is pushed below aggregates on its columns and below the
    projections that compute them, and so re-evaluates them (for instance
    parses every document again).  The condition becomes a generated marker
    column instead; a filter on generator output stays above the generator.
    """
    marker = F.explode_outer(F.when(cond, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", marker).where(F.col("_keep")).drop("_keep")
