"""The known users of the web log, for logs that grow by a day at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.levels import LeveledMinimum
from tessera.plans.weblog import access_log
from tessera.session import run_dir

USER_HISTORY_LEVELS_SQL = """
SELECT uid, min(day) AS first_day FROM access_log WHERE uid IS NOT NULL AND day IS NOT NULL GROUP BY uid
"""


def user_history_levels(spark: SparkSession, base: str, days: list[str] | None = None, recent: int = 7,
                        target: str | None = None, fanout: int = 4) -> DataFrame:
    """Every known user with the first day it was active, from a history to which each day adds only its new users.

    ``days`` are added to the history under ``target`` one by one, in any order. By default these are all days of
    the log, of which all but the ``recent`` last ones are loaded as one step."""
    history = LeveledMinimum(spark, target or run_dir(spark, "user_history_levels"), "uid string, first_day string", fanout)
    if days is None:
        found = access_log(spark, base).select("day").where("day IS NOT NULL").distinct().orderBy("day").collect()
        listed = [row["day"] for row in found]  # one value a day
        cut = max(len(listed) - recent, 0)
        steps = [listed[:cut]] * (cut > 0) + [[day] for day in listed[cut:]]
    else:
        steps = [[day] for day in days]
    for step in steps:
        history.add(access_log(spark, base, step).select("uid", F.col("day").alias("first_day")))
    return history.table()
