"""Column validation and normalization. Name matching is exact and case-sensitive."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from coursemart.errors import ColumnError


def rename_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliased columns to their canonical names; raise `ColumnError` on duplicate names."""
    names = [aliases.get(name, name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ColumnError(f"Columns present more than once: {', '.join(duplicates)}")
    return df.toDF(*names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise `ColumnError` with the sorted names of missing required columns."""
    missing_cols = sorted(set(required_cols).difference(df.columns))
    if missing_cols:
        raise ColumnError(f"Missing columns in {table_name}: {', '.join(missing_cols)}")
    return df


def add_missing_columns(df: DataFrame, optional_cols: Iterable[str]) -> DataFrame:
    """Add any missing optional columns as null string columns."""
    missing_cols = [name for name in optional_cols if name not in df.columns]
    return df.withColumns({name: lit(None).cast("string") for name in missing_cols})


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns`` while blocking predicate pushdown on the new columns.

    Use this for expensive expressions referenced by later filters and joins. Catalyst pushes a
    filter below a projection by inlining the projected expressions, evaluating them twice per row.
    Filters stay above a generator, and this one yields exactly one row per input row.
    """
    projected_df = df.withColumns(dict(columns))
    passthrough_cols = [
        f"`{name}`" for name in projected_df.columns if name not in columns
    ]
    return projected_df.select(*passthrough_cols, inline(array(struct(*columns))))
