"""Streaming jobs over the access log: URL hits in trailing 24-hour windows sliding every
4 seconds, and running hit counts kept as per-URL state."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.window import Window

from tessera.session import run_dir, table_path
from tessera.streaming.sinks import batch_deltas, keyed_upserts, latest_per_key, read_deltas, run_until_done
from tessera.streaming.sources import table_stream

URL_HITS_24H_SLIDING_SQL = """
WITH h AS (SELECT url, epoch(try_strptime(access_time, '%Y-%m-%d %H:%M:%S'))::BIGINT // 4 AS pane
           FROM access_log WHERE url IS NOT NULL AND try_strptime(access_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
c AS (SELECT url, pane, count(*) AS n FROM h GROUP BY url, pane)
SELECT make_timestamp((pane - k) * 4 * 1000000) AS window_start,
       make_timestamp((pane - k) * 4 * 1000000 + 86400000000::BIGINT) AS window_end, url, sum(n) AS cnts
FROM c, range(21600) t(k) GROUP BY 1, 2, 3
"""


def hit_times(log: DataFrame) -> DataFrame:
    ts = F.try_to_timestamp(F.col("access_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return log.select("url", ts.alias("ts")).where(F.col("url").isNotNull() & F.col("ts").isNotNull())


def sliding_counts_from_panes(panes: DataFrame, key: str, panes_per_window: int, pane_seconds: int) -> DataFrame:
    """Counts per (window, key) for windows of ``panes_per_window`` panes sliding one pane,
    from hit counts per (key, pane).

    A pane p lies in the windows starting at p-W+1 .. p, so each key's count is a step
    function of the window start that changes only at p-W+1 (+n) and p+1 (-n). The starts are
    cut into blocks of several windows, and each pane goes to the one or two blocks that hold its
    starts. There the changes are summed, a running sum gives each constant segment, and
    segments with a positive count are expanded to their starts. So panes are shuffled once,
    and a task holds one block of a key, not its whole time span. A pane's count may come in
    several rows."""
    w = panes_per_window
    span = max(4 * w, 20_000)  # starts in a block
    first = F.col("pane") - (w - 1)
    blocks = F.explode(F.sequence(F.floor(first / span), F.floor(F.col("pane") / span))).alias("block")
    # the number of partitions is given, as the output is far larger than what is shuffled
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = panes.select(key, "pane", "n", blocks).repartition(parts, key, "block")
    end = (F.col("block") + 1) * span
    changes = dealt.select(key, "block", F.explode(F.array(
        F.struct(F.greatest(first, end - span).alias("at"), F.col("n").alias("d")),
        F.struct((F.col("pane") + 1).alias("at"), (-F.col("n")).alias("d")))).alias("c"))
    points = changes.where(F.col("c.at") < end).groupBy(key, "block", F.col("c.at").alias("at")).agg(F.sum("c.d").alias("d"))
    order = Window.partitionBy(key, "block").orderBy("at")
    segments = (points.withColumn("level", F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("until", F.coalesce(F.lead("at").over(order), end) - 1)
                .where(F.col("level") > 0))
    starts = segments.select(key, "level", F.explode(F.sequence("at", "until")).alias("start"))
    return starts.select(F.timestamp_seconds(F.col("start") * pane_seconds).alias("window_start"),
                         F.timestamp_seconds((F.col("start") + w) * pane_seconds).alias("window_end"),
                         key, F.col("level").alias("cnts"))


def url_hits_24h_sliding(spark: SparkSession, base: str, window_seconds: int = 86400, slide_seconds: int = 4,
                         max_files: int | None = None, target: str | None = None) -> DataFrame:
    """Hits per URL in trailing windows of ``window_seconds`` sliding every
    ``slide_seconds`` (aligned to the epoch), by access time, read as a stream. Each
    micro-batch stores its hit counts per (url, slide-sized pane); the windows are built
    from the summed panes, so a row is never copied into each of its 21,600 windows."""
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    target = target or run_dir(spark, "url_hits_24h_sliding")
    hits = hit_times(table_stream(spark, table_path(base, "access_log"), max_files))

    def summarize(batch: DataFrame) -> DataFrame:
        pane = F.floor(F.unix_seconds("ts") / slide_seconds).cast("bigint")
        return batch.groupBy("url", pane.alias("pane")).agg(F.count(F.lit(1)).alias("n"))

    run_until_done(hits.writeStream.foreachBatch(batch_deltas(f"{target}/panes", summarize)), f"{target}/checkpoint")
    panes = read_deltas(spark, f"{target}/panes", "url string, pane long, n long")
    return sliding_counts_from_panes(panes, "url", window_seconds // slide_seconds, slide_seconds).select(
        "window_start", "window_end", "url", "cnts")


URL_HITS_KEYED_STATE_SQL = "SELECT url, count(*) AS cnts FROM access_log WHERE url IS NOT NULL GROUP BY url"


def url_hits_keyed_state(spark: SparkSession, base: str, max_files: int | None = None,
                         target: str | None = None) -> DataFrame:
    """Running hit count per URL kept as explicit per-key state (never expiring) in the
    stream's checkpoint; each micro-batch stores the counts it changed under its batch id.
    Each task counts its own rows before the shuffle, so a busy URL reaches its state as a few
    partial counts."""
    def count_rows(batches):
        for pdf in batches:
            counts = pdf["url"].value_counts()
            yield pd.DataFrame({"url": counts.index, "n": counts.to_numpy()})

    def add_to_state(key, batches, state):
        seen = (state.get[0] if state.exists else 0) + sum(int(pdf["n"].sum()) for pdf in batches)
        state.update((seen,))
        yield pd.DataFrame({"url": [key[0]], "cnts": [seen]})

    target = target or run_dir(spark, "url_hits_keyed_state")
    log = table_stream(spark, table_path(base, "access_log"), max_files).select("url").where(F.col("url").isNotNull())
    counts = log.mapInPandas(count_rows, "url string, n long").groupBy("url").applyInPandasWithState(
        add_to_state, "url string, cnts long", "cnts long", "update", GroupStateTimeout.NoTimeout)
    run_until_done(counts.writeStream.outputMode("update").foreachBatch(keyed_upserts(f"{target}/counts")),
                   f"{target}/checkpoint")
    return latest_per_key(spark, f"{target}/counts", ["url"], "url string, cnts long")
