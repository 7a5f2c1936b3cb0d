"""Declared table constraints as checks that report, and the on-delete cascade.

Parquet tables enforce nothing on write, so keys, not-null columns and foreign
keys are checked after a load and reported as rows. Every check is an
aggregate with a map-side partial step followed, for foreign keys, by an anti
join of *distinct* child keys against parent keys, so a child key held by a
large share of the rows never concentrates work in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "key_value", "row_count"]


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per listed column with ``column_name`` and ``null_count``, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_count)")


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row: ``key_value`` and ``row_count``."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_foreign_key(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null key has no parent, all child columns unchanged."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return child.where(F.col(key).isNotNull()).join(
        parents, F.col(key) == F.col("_parent_key"), "left_anti"
    )


def orphan_key_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child key values missing from the parent, with the number of child rows holding each."""
    counts = (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return counts.join(parents, F.col("key_value") == F.col("_parent_key"), "left_anti")


def _report(table: str, check: str, column: str, rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.col("key_value").cast("string").alias("key_value"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def constraint_report(
    tables: dict[str, DataFrame],
    not_null: dict[str, Iterable[str]],
    unique: dict[str, Iterable[str]],
    foreign_keys: Iterable[tuple[str, str, str, str]],
) -> DataFrame:
    """Every violation as (table_name, check_name, column_name, key_value, row_count).

    ``not_null`` gives one row per column holding nulls (``key_value`` null);
    ``unique`` one row per repeated value; ``foreign_keys`` lists
    (child table, child column, parent table, parent column) and gives one row
    per missing child key value, a null key passing.
    """
    parts: list[DataFrame] = []
    for table, columns in not_null.items():
        columns = list(columns)
        nulls = check_not_null(tables[table], columns).where(F.col("null_count") > 0)
        parts.append(
            nulls.select(
                F.lit(table).alias("table_name"),
                F.lit("not_null").alias("check_name"),
                F.col("column_name"),
                F.lit(None).cast("string").alias("key_value"),
                F.col("null_count").alias("row_count"),
            )
        )
    for table, columns in unique.items():
        for column in columns:
            parts.append(_report(table, "unique", column, check_unique(tables[table], column)))
    for child, key, parent, parent_key in foreign_keys:
        orphans = orphan_key_counts(tables[child], key, tables[parent], parent_key)
        parts.append(_report(child, "foreign_key", key, orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(
    levels: Sequence[tuple[DataFrame, str, str | None]], deleted_keys: DataFrame
) -> list[DataFrame]:
    """Remove rows as an on-delete cascade does, level by level.

    ``levels`` lists (table, own key, reference to the level above) from the root
    down; the root's reference is ``None``. ``deleted_keys`` holds one column of
    root keys. Returns the remaining rows of each level. A null or dangling
    reference never matches, so such rows stay; rows with a null one are set aside
    before the join, where they would all meet in one task.
    """
    remaining: list[DataFrame] = []
    doomed = deleted_keys.select(F.col(deleted_keys.columns[0]).alias("_gone")).distinct()
    for i, (table, own_key, ref) in enumerate(levels):
        match_col = own_key if i == 0 else ref
        keyed = table.where(F.col(match_col).isNotNull())
        removed = keyed.join(doomed, F.col(match_col) == F.col("_gone"), "left_semi")
        kept = keyed.join(doomed, F.col(match_col) == F.col("_gone"), "left_anti")
        remaining.append(kept.union(table.where(F.col(match_col).isNull())))
        doomed = removed.select(F.col(own_key).alias("_gone")).distinct() if own_key else None
        if doomed is None:
            break
    return remaining
