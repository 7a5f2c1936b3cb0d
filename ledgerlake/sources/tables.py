"""Reading the stored source tables.

Each table is one Parquet dataset named after the table under a data root.
Reads are lazy: Catalyst pushes column pruning and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table exactly as it is: stored names, types and values."""
    return spark.read.parquet(table_path(root, name))


class SourceTables:
    """Lazy access to the tables under one data root, each read at most once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]


def table_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole operational table, every row and column as stored, in parallel slices.

    The Parquet reader splits files into slices of ``spark.sql.files.maxPartitionBytes``
    at row-group boundaries, so each row is read exactly once whatever the slicing.
    """
    return read_source(spark, root, name)


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read an operational table over JDBC in ``num_partitions`` parallel range slices.

    Spark issues one query per slice of ``partition_column``; rows outside the
    bounds land in the first or last slice, so none is lost or read twice.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
