"""Keeping the rows that pass a test computed from costly columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, keep: Column, cols: list[str | Column] | None = None) -> DataFrame:
    """The rows of ``df`` for which ``keep`` is true, projected to ``cols`` (default: all columns).

    A ``where`` on a column that a projection computes is pushed below that
    projection with the expression copied in, so a parsed JSON value would be
    parsed twice. Emitting each kept row from a generator (a one-element
    array, or nothing) keeps the test above the projection and the parse in
    one place.
    """
    cols = cols if cols is not None else df.columns
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return df.select(F.inline(F.when(F.coalesce(keep, F.lit(False)), F.array(row))))
