"""Published tables in Spark's catalog, under names like ``staging.users``.

Replacing a table stores the new rows under a name of their own and then gives them the
table's name. A write that fails leaves the table as it was, and a job that still reads
the earlier rows can finish: their files stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.session import new_workspace


def new_database(spark: SparkSession, purpose: str) -> str:
    """An empty database for one run of ``purpose``, stored beneath the shared folder; returns its name."""
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_workspace(spark, purpose)}'")
    return name


def replace_table(df: DataFrame, name: str) -> None:
    """Make ``df`` the whole contents of the table ``name`` (``database.table``), whatever it held before."""
    spark = df.sparkSession
    written = f"{name}_{uuid.uuid4().hex[:12]}"
    database, table = written.split(".")
    # With a path of its own the table is external: dropping its name later removes no file.
    df.write.option("path", f"{spark.catalog.getDatabase(database).locationUri}/{table}").saveAsTable(written)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {name}")


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by name; rows already there are not rewritten."""
    table = df.sparkSession.table(name)
    missing, extra = set(table.columns) - set(df.columns), set(df.columns) - set(table.columns)
    if missing or extra:
        raise ValueError(f"batch columns differ from the table: missing {missing}, extra {extra}")
    df.select(*table.columns).write.insertInto(name)


def ensure_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Create an empty table with ``schema`` unless one exists, which then stays as it is; return its rows."""
    if not spark.catalog.tableExists(name):
        replace_table(spark.createDataFrame([], schema), name)
    return spark.table(name)
