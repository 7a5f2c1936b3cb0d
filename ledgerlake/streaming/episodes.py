"""Episodes of activity, kept while rows arrive in any order.

What is stored is one row per user with that user's episodes so far. A batch of new rows
joins them to the stored episodes of its own users only, and stores these users anew, so
late rows need no watermark and a repeated batch gives the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.commerce import CLEAN_SOURCES_SQL
from ledgerlake.session import new_workspace
from ledgerlake.streaming.running import cleaned_stream, latest_changes, run_batches

PAUSE = "INTERVAL 24 HOURS"
EPISODE = "struct<episode_start:timestamp_ntz,episode_end:timestamp_ntz,activities:bigint,checkouts:bigint>"
STORED = f"user_id bigint, episodes array<{EPISODE}>"


def moments(activity: DataFrame) -> DataFrame:
    """Each user's activity at one moment as an episode of its own."""
    return activity.groupBy("user_id", F.col("activity_date").alias("episode_start")).agg(
        F.first("activity_date").alias("episode_end"), F.count(F.lit(1)).alias("activities"), F.count_if(F.col("activity_type") == "checkout").alias("checkouts")
    )


def join_episodes(parts: DataFrame) -> DataFrame:
    """Parts of episodes put together wherever less than a pause lies between them.

    A user's parts are first joined within each week, then across weeks: then a few are
    left of each week, however active the user.
    """

    def joined(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy("episode_start", "episode_end")
        last = F.max("episode_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("episode_start") >= last + F.expr(PAUSE), F.lit(True)).cast("int")
        numbered = rows.withColumn("_opens", opens)
        numbered = numbered.withColumn("_episode", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        return numbered.groupBy(*keys, "_episode").agg(
            F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"),
            F.sum("activities").alias("activities"), F.sum("checkouts").alias("checkouts"),
        ).drop("_episode")

    weekly = joined(parts.withColumn("_week", F.date_trunc("week", "episode_start")), ["user_id", "_week"])
    return joined(weekly.drop("_week"), ["user_id"])


def listed(stored: DataFrame) -> DataFrame:
    """Stored users as one row per episode."""
    return stored.select("user_id", F.inline("episodes"))


def keep_episodes(activity: DataFrame, output: str, checkpoint: str) -> None:
    """Bring the episodes under ``output`` up to date with all cleaned activity that has arrived.

    Progress lies under ``checkpoint``; calling again after a stop goes on from there.
    """
    spark = activity.sparkSession
    stored_as = spark.createDataFrame([], STORED)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = moments(batch)
        before = latest_changes(batch.sparkSession, output, ["user_id"], stored_as, through=batch_id - 1)
        touched = before.join(new.select("user_id").distinct(), "user_id", "left_semi")
        episodes = join_episodes(listed(touched).unionByName(new))
        rows = episodes.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("episode_start", "episode_end", "activities", "checkouts"))).alias("episodes"))
        rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch").mode("append").parquet(f"{output}/changes")

    run_batches(activity, write_batch, checkpoint)


def activity_episodes(spark: SparkSession, root: str, workspace: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each user's activity in episodes separated by pauses of a day or more, kept as a stream."""
    workspace = workspace or new_workspace(spark, "activity_episodes")
    keep_episodes(cleaned_stream(spark, root, "user_activity", files_per_batch), f"{workspace}/output", f"{workspace}/checkpoint")
    return listed(latest_changes(spark, f"{workspace}/output", ["user_id"], spark.createDataFrame([], STORED)))


ACTIVITY_EPISODES_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
marked AS (SELECT *, CASE WHEN activity_date < lag(activity_date) OVER w + INTERVAL 24 HOURS THEN 0 ELSE 1 END AS opens
           FROM c_activity WINDOW w AS (PARTITION BY user_id ORDER BY activity_date)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY activity_date ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT user_id, min(activity_date) AS episode_start, max(activity_date) AS episode_end, count(*) AS activities,
       count(*) FILTER (WHERE activity_type = 'checkout') AS checkouts
FROM numbered GROUP BY user_id, episode"""
