"""Episodes kept as a stream equal those over all rows at once, however late rows arrive."""

import datetime as dt
import random

from ledgerlake.streaming import episodes
from ledgerlake.streaming.running import fold_changes, latest_changes

DAY = dt.datetime(2024, 1, 1)


def by_hand(rows: list[tuple]) -> list[tuple]:
    found: list[list] = []
    for user, kind, at in sorted(rows, key=lambda x: (x[0], x[2])):
        if not found or found[-1][0] != user or at - found[-1][2] >= dt.timedelta(hours=24):
            found.append([user, at, at, 0, 0])
        found[-1][2] = at
        found[-1][3] += 1
        found[-1][4] += kind == "checkout"
    return sorted(map(tuple, found))


def test_late_rows_extend_and_join_episodes(spark, scratch):
    make = random.Random(9)
    rows = [(make.randrange(6), make.choice(("login", "checkout", "Checkout")), DAY + dt.timedelta(hours=make.randrange(24 * 90))) for _ in range(300)]
    rows += [(1, "login", DAY + dt.timedelta(hours=24 * 200 + i)) for i in (0, 48, 24)] + rows[:20]  # exactly a day apart, and repeats
    make.shuffle(rows)
    folder, output = f"{scratch}/source", f"{scratch}/output"
    stored_as = spark.createDataFrame([], episodes.STORED)

    def arrive(part: list[tuple]) -> None:
        raw = [(str(i), str(user), kind, f"{at}") for i, (user, kind, at) in enumerate(part)]
        spark.createDataFrame(raw, "Activity_ID string, User_ID string, Activity_Type string, Activity_Date string").coalesce(1).write.mode("append").parquet(f"{folder}/user_activity.parquet")

    for i in range(0, len(rows), 90):
        arrive(rows[i : i + 90])
        activity = episodes.cleaned_stream(spark, folder, "user_activity", 1)
        episodes.keep_episodes(activity, output, f"{scratch}/checkpoint")
        if i == 90:
            fold_changes(spark, output, ["user_id"], stored_as)
        found = episodes.listed(latest_changes(spark, output, ["user_id"], stored_as)).collect()
        assert sorted(map(tuple, found)) == by_hand(rows[: i + 90])
