"""Row filters and gap fillers used by the table cleaning rules.

All are narrow transformations (no shuffle): they filter or project within
each partition and can be fused by whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_count(columns: Sequence[str]) -> Column:
    """Number of null cells among ``columns`` in a row."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def null_share(columns: Sequence[str]) -> Column:
    """Share of null cells among ``columns`` in a row, between 0 and 1."""
    return missing_count(columns) / F.lit(float(len(columns)))


def is_sparse(columns: Sequence[str], threshold: float = 0.70) -> Column:
    """True when more than ``threshold`` of the row's cells are null."""
    return null_share(columns) > F.lit(threshold)


def drop_sparse_rows(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.70) -> DataFrame:
    """Keep rows whose null share is at most ``threshold``."""
    cols = list(columns or df.columns)
    return df.where(~is_sparse(cols, threshold))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any of ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column by a fixed value of the column's type.

    Values of any type (text, number, date) are applied as typed literals, so the
    plan keeps them as constants.
    """
    if not values:
        return df
    replaced = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items() if v is not None}
    return df.withColumns(replaced) if replaced else df
