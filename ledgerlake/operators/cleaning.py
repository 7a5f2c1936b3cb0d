"""Cleaning raw operational tables: blanks, required columns, names and types.

Raw commerce tables arrive as text with the empty string for a missing value.
Cleaning turns blanks into nulls, drops rows missing a required value, types the
columns strictly (a kept value that does not parse fails the job) and
lower-cases the names. Every step is a narrow projection or filter, so the
whole cleaning fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.scalars import (
    lenient_int,
    nullable_string,
    parse_timestamp,
    strict_bigint,
    strict_number,
)
from ledgerlake.schemas import SourceSpec


def blank_to_null(df: DataFrame) -> DataFrame:
    """The empty string becomes null in every text column; white space stays text."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def drop_missing_required(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Drop rows with a null in any of ``columns``; no columns means no filter."""
    if not columns:
        return df
    return df.dropna(how="any", subset=list(columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, leaving values alone."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform_schema(
    df: DataFrame,
    integers: Sequence[str] = (),
    strings: Sequence[str] = (),
    timestamps: Sequence[str] = (),
) -> DataFrame:
    """Coerce groups of columns, each group with its own null policy.

    ``integers``: read as a decimal number and truncated; bad or missing gives 0.
    ``strings``: text unchanged, null stays null. ``timestamps``: strict
    ``yyyy-MM-dd[ HH:mm:ss]``; blank gives null, other text fails the job.
    Columns in no group pass through; order and names are kept.
    """
    rules = {c: lenient_int for c in integers}
    rules.update({c: nullable_string for c in strings})
    rules.update({c: parse_timestamp for c in timestamps})
    return df.select(*[rules[c](c).alias(c) if c in rules else F.col(c) for c in df.columns])


def _typed(spec: SourceSpec, column: str) -> Column:
    if column in spec.ids:
        return strict_bigint(column)
    if column in spec.money:
        return strict_number(column, 18, 3)
    if column in spec.rates:
        return strict_number(column, 9, 4)
    if column in spec.timestamps:
        return parse_timestamp(column, spec.time_layout)
    return F.nullif(F.col(column), F.lit("")) if column not in spec.required_columns else F.col(column)


def clean_source(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Blanks to null, drop rows missing a required value, type strictly, lower-case names.

    Repeated rows stay. Text columns outside the typed groups keep case, spaces
    and Unicode exactly. The filter names the stored columns, so it reaches the scan.
    """
    kept = raw
    for column in spec.required_columns:
        kept = kept.where(F.col(column).isNotNull())
        if isinstance(raw.schema[column].dataType, StringType):
            kept = kept.where(F.col(column) != "")
    return kept.select(*[_typed(spec, c).alias(c.lower()) for c in spec.raw_columns])


def rejected_rows(raw: DataFrame, table_name: str, spec: SourceSpec) -> DataFrame:
    """Raw rows that :func:`clean_source` drops, with the first missing required column.

    Columns: ``table_name``; ``row_text``, the raw values in column order joined
    by ``,`` with null written as the empty string; ``missing_column``, the first
    required column in column order that is blank or null.
    """

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c).cast("string") == F.lit(""))

    required = [c for c in spec.raw_columns if c in spec.required_columns]
    first_missing = F.coalesce(*[F.when(missing(c), F.lit(c)) for c in required])
    row_text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in spec.raw_columns])
    return raw.select(
        F.lit(table_name).alias("table_name"),
        row_text.alias("row_text"),
        first_missing.alias("missing_column"),
    ).where(F.col("missing_column").isNotNull())
