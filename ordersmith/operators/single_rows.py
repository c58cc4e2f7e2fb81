"""Combining one-row aggregates into one row.

Each aggregate is computed as its own plan and attached to the first as
scalar subqueries, so no join of any kind is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def combine_single_rows(base: DataFrame, *others: DataFrame) -> DataFrame:
    """The one row of ``base`` extended with every column of ``others``,
    each of which must be a one-row aggregate."""
    extra = [o.select(c).scalar().alias(c) for o in others for c in o.columns]
    return base.select("*", *extra)
