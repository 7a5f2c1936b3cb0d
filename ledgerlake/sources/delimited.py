"""Comma-separated inputs: typed CSV loads and comma-packed workbook sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.scalars import split_string
from ledgerlake.sources.folders import publish
from ledgerlake.sources.store import replace_table


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load comma-separated text with a header line into ``schema``, matched by position.

    Header names are not used. Double quotes protect fields holding commas or
    quotes; an empty field reads as null; text keeps its spaces and case. The frame is
    lazy and Spark parses only the columns that are read, so a job that must reject
    malformed fields uses :func:`load_csv_table`.
    """
    nullable = StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return (
        spark.read.schema(nullable)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def load_csv_table(spark: SparkSession, path: str, schema: StructType, target: str) -> DataFrame:
    """Load a comma-separated file as :func:`load_csv` does, store it as the table ``target`` and return its rows.

    Storing parses every field, so one that does not parse fails the whole load and
    leaves the table as it was.
    """
    replace_table(load_csv(spark, path, schema), target)
    return spark.table(target)


# Text as people open it: quotes only where needed, nulls and empty texts as empty fields.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header line, to a folder that must not exist yet."""
    df.write.options(header=True, **CSV_OPTIONS).csv(path)


def publish_csv(df: DataFrame, root: str, name: str) -> str:
    """The same at ``<root>/<name>``, in place of the text published there before; returns the path."""
    return publish(df.sparkSession, df.write.options(header=True, **CSV_OPTIONS), "csv", root, name)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of published text as ``record``, one row each, without the header lines.

    Fields may hold line breaks, so the files are parsed and each record is put together
    again by the rules it was written by.
    """
    fields = spark.read.options(header=True, multiLine=True, **CSV_OPTIONS).csv(path)
    return fields.select(F.to_csv(F.struct(*[F.col(f"`{name}`") for name in fields.columns]), CSV_OPTIONS).alias("record"))


def header_columns(header: str) -> list[str]:
    """Column names of a packed header: split on every comma, nothing trimmed."""
    return header.split(",")


def split_packed_records(lines: DataFrame, columns: list[str], packed: str = "packed") -> DataFrame:
    """Expand one comma-packed text column into string columns named ``columns``.

    Field ``i`` goes to column ``i`` as text, with no quoting or trimming. A line
    with fewer fields gets null in the missing columns, an empty field stays the
    empty string, and a line with more fields than ``columns`` fails the job.
    """
    fields = split_string(packed)
    width = F.size(fields)
    too_wide = F.raise_error(
        F.concat(F.lit(f"packed line has more than {len(columns)} fields: "), F.col(packed))
    )
    checked = lines.select(F.when(width > len(columns), too_wide).otherwise(fields).alias("_fields"))
    return checked.select(*[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(columns)])


def sheet_headers(headers: DataFrame) -> dict[str, list[str]]:
    """Column names per sheet from a (sheet, header) table.

    The table holds one short row per sheet; only these names, which define the
    output schemas, are brought to the Spark driver.
    """
    return {r["sheet"]: header_columns(r["header"]) for r in headers.select("sheet", "header").collect()}


def split_sheet(rows: DataFrame, headers: dict[str, list[str]], sheet: str) -> DataFrame:
    """The lines of one sheet split into its header's columns."""
    lines = rows.where(F.col("sheet") == F.lit(sheet)).select("packed")
    return split_packed_records(lines, headers[sheet])


def stage_sheets(rows: DataFrame, headers: dict[str, list[str]], target: str) -> dict[str, str]:
    """Split every sheet and store it in the database ``target`` as a table named after the sheet.

    Each store replaces the earlier contents of that table; running twice gives
    the same tables. Lines of a sheet without a header fail the load before anything is
    stored. Returns the tables' full names by sheet.
    """
    unknown = rows.where(~F.coalesce(F.col("sheet").isin(*headers), F.lit(False))).select("sheet").first()
    if unknown:
        raise ValueError(f"sheet {unknown.sheet!r} has lines but no header")
    tables = {sheet: f"{target}.{sheet}" for sheet in sorted(headers)}
    for sheet, name in tables.items():
        replace_table(split_sheet(rows, headers, sheet), name)
    return tables
