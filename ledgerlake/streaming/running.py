"""Running per-user and per-day results over commerce rows arriving as a stream.

Sources are Parquet files dropped into a folder, read with Structured
Streaming in micro-batches. Each row is cleaned exactly as in the batch
extraction (rows missing a required value are skipped, kept values that do not
parse fail the query). Running results live in Spark's checkpointed state
store, so a restart resumes from the last committed batch and neither loses
nor double counts a row.

Each micro-batch stores the keys it changed (update mode), with their whole new
values, under its number. The current result is the latest row per key across batches
(:func:`latest_changes`), so a batch that is repeated after a stop changes nothing.
:func:`fold_changes` puts the batches of a long-running stream together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import event_time
from ledgerlake.operators.cleaning import clean_source
from ledgerlake.schemas import COMMERCE_SOURCES
from ledgerlake.session import new_workspace
from ledgerlake.sources.folders import names_like, path_exists


def read_source_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Raw rows of ``<folder>/<table>.parquet`` as they arrive.

    The table is one file, or a folder in which part files keep arriving; a missing
    table fails. A stream source must be a folder or a pattern, so the path is given as
    a pattern that matches this name only.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def cleaned_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    return clean_source(read_source_stream(spark, folder, table, files_per_batch), COMMERCE_SOURCES[table])


def user_spend_updates(transactions: DataFrame) -> DataFrame:
    """Running count, exact spend and first and last time per user (late rows count)."""
    return transactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("transaction_amount").cast("decimal(18,3)").alias("total_spent"),
        F.min("timestamp").alias("first_transaction_date"),
        F.max("timestamp").alias("last_transaction_date"),
    )


def latest_activity_updates(activity: DataFrame) -> DataFrame:
    """Each user's activity with the greatest time, the smaller id winning ties."""
    best = F.max(
        F.struct(
            F.col("activity_date").alias("_order"),
            F.negative("activity_id").alias("_tie"),
            F.col("activity_type").alias("last_activity"),
            F.col("activity_date").alias("last_activity_date"),
        )
    )
    return activity.groupBy("user_id").agg(best.alias("_best")).select(
        "user_id", "_best.last_activity", "_best.last_activity_date"
    )


def activity_state_updates(activity: DataFrame) -> DataFrame:
    """Each user's number of activity rows, next to the latest activity as in :func:`latest_activity_updates`."""
    order = F.struct("activity_date", F.negative("activity_id").alias("_tie"), "activity_type")
    return activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity_rows"), F.max(order).alias("_best")).select(
        "user_id", "activity_rows", F.col("_best.activity_type").alias("last_activity"), F.col("_best.activity_date").alias("last_activity_date")
    )


def daily_revenue_updates(transactions: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Count and exact amount per zoneless calendar day.

    Rows up to ``lateness`` behind the latest time seen still land in their own
    day; older days' state is then released.
    """
    timed = transactions.withColumn("_event", event_time("timestamp")).withWatermark("_event", lateness)
    per_day = timed.groupBy(F.window("_event", "1 day").alias("_day")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("transaction_amount").cast("decimal(18,3)").alias("total_amount"),
    )
    day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("_day.start")) / F.lit(86_400_000_000)).cast("int")
    )
    return per_day.select(day.alias("day"), "transaction_count", "total_amount")


def run_batches(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, one call of ``write_batch`` for each batch.

    Progress and state are kept under ``checkpoint``; calling again after a stop resumes
    from the last committed batch, which may then be written a second time.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@contextmanager
def state_part_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams that first start in here keep their running state in one part for each core.

    Every batch writes files of its own for each part, which takes longer than the rows
    themselves when the parts are as many as a large shuffle has. A stream keeps the
    number that it started with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_end(updates: DataFrame, output: str, checkpoint: str) -> None:
    """Process everything available now, storing each batch's changed rows under ``output``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch").mode("append").parquet(f"{output}/changes")

    with state_part_per_core(updates.sparkSession):
        run_batches(updates, write_batch, checkpoint, "update")


def folded_through(spark: SparkSession, output: str) -> tuple[int, str | None]:
    """The last batch of the latest fold, and the fold's folder; -1 and null without one."""
    if not path_exists(spark, f"{output}/folds"):
        return -1, None
    last = spark.read.schema("through long, folder string").json(f"{output}/folds").orderBy(F.desc("through"), "folder").first()
    return (last.through, last.folder) if last else (-1, None)


def latest_changes(spark: SparkSession, output: str, keys: list[str], schema_of: DataFrame, through: int | None = None) -> DataFrame:
    """The current result: for each key, its row from the latest batch that changed it.

    Reads the latest fold and the batches after it, up to ``through`` if given.
    """
    folded, folder = folded_through(spark, output)
    batches = [int(name.partition("=")[2]) for name in names_like(spark, f"{output}/changes/batch=*")]
    paths = [f"{output}/changes/batch={x}" for x in sorted(batches) if x > folded and (through is None or x <= through)]
    parts = []
    if folder:
        parts.append(spark.read.schema(schema_of.schema).parquet(f"{output}/{folder}").withColumn("batch", F.lit(folded).cast("bigint")))
    if paths:
        schema = schema_of.withColumn("batch", F.lit(0).cast("bigint")).schema
        parts.append(spark.read.schema(schema).option("basePath", f"{output}/changes").parquet(*paths))
    if not parts:
        return spark.createDataFrame([], schema_of.schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    value_cols = [c for c in schema_of.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def fold_changes(spark: SparkSession, output: str, keys: list[str], schema_of: DataFrame, ended: bool = True) -> int | None:
    """Put the stored output of all finished batches into one, so that reads no longer open them.

    The stream goes on from where it was, since its progress and state lie elsewhere. The
    fold counts once its name is noted, in one small file; a stop before that changes
    nothing, and readers use either the batches or their fold. While the stream is
    running, say ``ended=False``: its newest batch may be half written and stays as it is.
    Returns the last batch folded, or null where there was nothing to fold.
    """
    batches = [int(name.partition("=")[2]) for name in names_like(spark, f"{output}/changes/batch=*")]
    through = max(batches, default=-1) - (0 if ended else 1)
    if through <= folded_through(spark, output)[0]:
        return None
    folder = f"fold-{through}-{uuid.uuid4().hex[:8]}"
    latest_changes(spark, output, keys, schema_of, through).write.parquet(f"{output}/{folder}")
    spark.createDataFrame([(through, folder)], "through long, folder string").coalesce(1).write.mode("append").json(f"{output}/folds")
    return through


StreamBuilder = Callable[[DataFrame], DataFrame]


def run_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    build: StreamBuilder,
    keys: list[str],
    workspace: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run ``build`` over ``table`` arriving in ``folder`` and return the current result."""
    updates = build(cleaned_stream(spark, folder, table, files_per_batch))
    run_to_end(updates, f"{workspace}/output", f"{workspace}/checkpoint")
    return latest_changes(spark, f"{workspace}/output", keys, updates)


def user_spend_stream(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Running per-user transaction count, spend and first and last time, as a stream."""
    workspace = workspace or new_workspace(spark, "user_spend_stream")
    return run_stream(spark, root, "transactions", user_spend_updates, ["user_id"], workspace)


def latest_activity_stream(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Each user's latest activity kept up to date as activity rows stream in."""
    workspace = workspace or new_workspace(spark, "latest_activity_stream")
    return run_stream(spark, root, "user_activity", latest_activity_updates, ["user_id"], workspace)


def daily_revenue_stream(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Per calendar day, transaction count and amount, kept as a stream."""
    workspace = workspace or new_workspace(spark, "daily_revenue_stream")
    return run_stream(spark, root, "transactions", daily_revenue_updates, ["day"], workspace)


USER_SPEND_STREAM_SQL = """
SELECT CAST(User_ID AS BIGINT) AS user_id, count(*) AS total_transactions,
       CAST(sum(CAST(Transaction_Amount AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS total_spent,
       min(CAST(Timestamp AS TIMESTAMP)) AS first_transaction_date,
       max(CAST(Timestamp AS TIMESTAMP)) AS last_transaction_date
FROM transactions
WHERE NULLIF(Transaction_ID, '') IS NOT NULL AND NULLIF(User_ID, '') IS NOT NULL
  AND NULLIF(Transaction_Amount, '') IS NOT NULL AND NULLIF(Timestamp, '') IS NOT NULL
GROUP BY 1"""

LATEST_ACTIVITY_STREAM_SQL = """
SELECT CAST(User_ID AS BIGINT) AS user_id,
       arg_max(Activity_Type, (CAST(Activity_Date AS TIMESTAMP), -CAST(Activity_ID AS BIGINT))) AS last_activity,
       max(CAST(Activity_Date AS TIMESTAMP)) AS last_activity_date
FROM user_activity
WHERE NULLIF(Activity_ID, '') IS NOT NULL AND NULLIF(User_ID, '') IS NOT NULL
  AND NULLIF(Activity_Type, '') IS NOT NULL AND NULLIF(Activity_Date, '') IS NOT NULL
GROUP BY 1"""

DAILY_REVENUE_STREAM_SQL = """
SELECT CAST(CAST(Timestamp AS TIMESTAMP) AS DATE) AS day, count(*) AS transaction_count,
       CAST(sum(CAST(Transaction_Amount AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS total_amount
FROM transactions
WHERE NULLIF(Transaction_ID, '') IS NOT NULL AND NULLIF(User_ID, '') IS NOT NULL
  AND NULLIF(Transaction_Amount, '') IS NOT NULL AND NULLIF(Timestamp, '') IS NOT NULL
GROUP BY 1"""
