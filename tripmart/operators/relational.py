"""Small relational operators shared by the jobs: projections, required keys, deletes,
defaults, coercion and the latest snapshot of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Picks, renames and reorders columns: ``{output name: input column}``, in output order."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def require_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops rows where any of ``columns`` is NULL."""
    return df.dropna(how="any", subset=list(columns))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Keeps the rows a SQL ``DELETE ... WHERE cond`` would keep: a NULL condition deletes nothing."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces NULL in each named column by its default; a missing field reads as NULL, so both are filled."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def coerce(df: DataFrame, types: Mapping[str, T.DataType | str]) -> DataFrame:
    """Converts text columns to the given types; text that does not convert becomes NULL."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """The rows on the table-wide greatest ``date_col``; one scalar subquery, run once."""
    return df.where(F.col(date_col) == df.select(F.max(date_col)).scalar())


def distinct_values(df: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    """Distinct values of ``col``; NULL is kept as one value unless ``keep_null`` is False."""
    out = df.select(col).distinct()
    return out if keep_null else out.where(F.col(col).isNotNull())
