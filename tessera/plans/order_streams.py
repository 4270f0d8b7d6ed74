"""Streaming jobs over the ``orders`` topic: running revenue totals with an offset ledger,
sliding-window counts and per-batch counts.

Every job runs its micro-batches through ``tessera.streaming.offsets``: redelivered records
are dropped against the consumed offset intervals, the batch's results are stored under its
batch id, and only then are its offsets recorded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.ranges import with_ip_label
from tessera.plans.orders import ORDERS_CTE
from tessera.session import read_table, run_dir, table_path
from tessera.sources.topics import with_order_fields
from tessera.streaming.offsets import ConsumedOffsets, deduplicated_batches, ledger_from_intervals
from tessera.streaming.sinks import VersionedTotals, read_deltas, run_until_done, write_batch
from tessera.streaming.sources import path_exists, table_stream

MONEY = "decimal(38,2)"


def run_order_batches(spark: SparkSession, base: str, target: str, handle: Callable[[DataFrame, int], None],
                      max_files: int | None = None, records: DataFrame | None = None) -> ConsumedOffsets:
    """Streams the orders topic from its earliest record and calls ``handle(orders,
    batch_id)`` with the batch's new records, parsed (``is_order`` and the order fields).
    ``records`` replaces the table-backed stream, e.g. with ``streaming.sources.kafka_stream``."""
    consumed = ConsumedOffsets(spark, f"{target}/offsets")
    if records is None:
        records = table_stream(spark, table_path(base, "order_records"), max_files)
    records = records.select("topic", "partition", "offset", "value", "timestamp")

    def on_fresh(fresh: DataFrame, batch_id: int) -> None:
        handle(with_order_fields(fresh), batch_id)

    run_until_done(records.writeStream.foreachBatch(deduplicated_batches(consumed, on_fresh)), f"{target}/checkpoint")
    return consumed


def _running_revenue(spark: SparkSession, base: str, job: str, keys: list[str], schema: str,
                     summarize, max_files: int | None, target: str | None) -> VersionedTotals:
    target = target or run_dir(spark, job)
    totals = VersionedTotals(spark, f"{target}/totals", keys, ["revenue", "orders"], schema)

    def handle(parsed: DataFrame, batch_id: int) -> None:
        totals(summarize(parsed.where("is_order")), batch_id)

    run_order_batches(spark, base, target, handle, max_files)
    return totals


def offset_ledger(spark: SparkSession, target: str, group_id: str = "order_revenue") -> DataFrame:
    """The ledger of a finished or running order stream: next offset per partition."""
    return ledger_from_intervals(ConsumedOffsets(spark, f"{target}/offsets").current(), group_id)


ORDER_REVENUE_TOTAL_SQL = ORDERS_CTE + "SELECT sum(amount) AS total, count(*) AS orders FROM o"


def order_revenue_total(spark: SparkSession, base: str, max_files: int | None = None,
                        target: str | None = None) -> DataFrame:
    """Running total revenue and order count of all valid orders, read as a stream from
    the earliest offset. Each batch is added to a stored totals table (idempotent by batch
    id) before its offsets are recorded."""
    def summarize(o: DataFrame) -> DataFrame:
        return o.agg(F.sum("amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))

    totals = _running_revenue(spark, base, "order_revenue_total", [], f"revenue {MONEY}, orders long",
                              summarize, max_files, target)
    cur = totals.current()
    return cur.select(F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("total"),
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


ORDER_REVENUE_BY_CATEGORY_SQL = ORDERS_CTE + """
SELECT category, sum(amount) AS revenue, count(*) AS orders FROM o GROUP BY category
"""


def order_revenue_by_category(spark: SparkSession, base: str, max_files: int | None = None,
                              target: str | None = None) -> DataFrame:
    """Running revenue and order count per product category (exact text)."""
    def summarize(o: DataFrame) -> DataFrame:
        return o.groupBy("category").agg(F.sum("amount").cast(MONEY).alias("revenue"),
                                         F.count(F.lit(1)).alias("orders"))

    totals = _running_revenue(spark, base, "order_revenue_by_category", ["category"],
                              f"category string, revenue {MONEY}, orders long", summarize, max_files, target)
    return totals.current().select("category", F.col("revenue").cast(MONEY), "orders")


ORDER_REVENUE_BY_PROVINCE_SQL = ORDERS_CTE + r"""
, ips AS (SELECT ip, CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
      AND TRY_CAST(split_part(ip, '.', 1) AS INTEGER) <= 255 AND TRY_CAST(split_part(ip, '.', 2) AS INTEGER) <= 255
      AND TRY_CAST(split_part(ip, '.', 3) AS INTEGER) <= 255 AND TRY_CAST(split_part(ip, '.', 4) AS INTEGER) <= 255
   THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
      + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
   FROM (SELECT DISTINCT ip FROM o)),
m AS (SELECT ips.ip, r.province FROM ips LEFT JOIN ip_rules r ON ips.n BETWEEN r.ip_lo AND r.ip_hi)
SELECT coalesce(m.province, '未知') AS province, sum(o.amount) AS revenue, count(*) AS orders
FROM o LEFT JOIN m ON o.ip = m.ip GROUP BY 1
"""


def order_revenue_by_province(spark: SparkSession, base: str, max_files: int | None = None,
                              target: str | None = None) -> DataFrame:
    """Running revenue per province of the buyer IP, unmatched addresses under the unknown
    label. The IP rules are joined to each micro-batch (range join per distinct ip)."""
    rules = read_table(spark, base, "ip_rules").select("ip_lo", "ip_hi", "province")

    def summarize(o: DataFrame) -> DataFrame:
        per_ip = o.groupBy("ip").agg(F.sum("amount").alias("a"), F.count(F.lit(1)).alias("c"))
        labelled = with_ip_label(spark, per_ip, rules)
        return labelled.groupBy("province").agg(F.sum("a").cast(MONEY).alias("revenue"),
                                                F.sum("c").alias("orders"))

    totals = _running_revenue(spark, base, "order_revenue_by_province", ["province"],
                              f"province string, revenue {MONEY}, orders long", summarize, max_files, target)
    return totals.current().select("province", F.col("revenue").cast(MONEY), "orders")


def _sliding_windows_sql(group: str) -> str:
    keys = f", {group}" if group else ""
    return ORDERS_CTE + f"""
, w AS (SELECT time_bucket(INTERVAL 4 SECOND, ts) - k * INTERVAL 4 SECOND AS window_start{keys}
        FROM o, range(3) t(k))
SELECT window_start, window_start + INTERVAL 12 SECOND AS window_end{keys}, count(*) AS cnts FROM w GROUP BY 1, 2{keys}
"""


ORDER_SLIDING_CATEGORY_COUNTS_SQL = _sliding_windows_sql("category")
ORDER_WINDOW_TOTALS_SQL = _sliding_windows_sql("")


def _sliding_counts(spark: SparkSession, base: str, job: str, keys: list[str], size: str, slide: str,
                    max_files: int | None, target: str | None) -> DataFrame:
    target = target or run_dir(spark, job)

    def handle(parsed: DataFrame, batch_id: int) -> None:
        counts = (parsed.where("is_order").groupBy(F.window("timestamp", size, slide).alias("w"), *keys)
                  .agg(F.count(F.lit(1)).alias("cnts"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "cnts"))
        write_batch(counts, f"{target}/deltas", batch_id)

    run_order_batches(spark, base, target, handle, max_files)
    key_schema = "".join(f", {k} string" for k in keys)
    d = read_deltas(spark, f"{target}/deltas", f"window_start timestamp, window_end timestamp{key_schema}, cnts long")
    return d.groupBy("window_start", "window_end", *keys).agg(F.sum("cnts").alias("cnts"))


def order_sliding_category_counts(spark: SparkSession, base: str, size: str = "12 seconds", slide: str = "4 seconds",
                                  max_files: int | None = None, target: str | None = None) -> DataFrame:
    """Orders per category in sliding windows of broker time, read as a stream. Each
    micro-batch stores its own window counts; the result sums them, so a restart neither
    loses nor double counts, and late orders still count in their windows."""
    return _sliding_counts(spark, base, "order_sliding_category_counts", ["category"], size, slide, max_files, target)


def order_window_totals(spark: SparkSession, base: str, size: str = "12 seconds", slide: str = "4 seconds",
                        max_files: int | None = None, target: str | None = None) -> DataFrame:
    """Valid orders per sliding window, without a key."""
    return _sliding_counts(spark, base, "order_window_totals", [], size, slide, max_files, target)


def order_batch_category_counts(spark: SparkSession, base: str, max_files: int | None = None,
                                target: str | None = None) -> DataFrame:
    """Orders per category within each micro-batch, without carry-over: one row per
    (batch_id, category) of that batch alone."""
    target = target or run_dir(spark, "order_batch_category_counts")

    def handle(parsed: DataFrame, batch_id: int) -> None:
        write_batch(parsed.where("is_order").groupBy("category").agg(F.count(F.lit(1)).alias("cnts")),
                    f"{target}/counts", batch_id)

    run_order_batches(spark, base, target, handle, max_files)
    return read_deltas(spark, f"{target}/counts", "category string, cnts long").select("batch_id", "category", "cnts")


def order_batch_ranking(spark: SparkSession, base: str, max_files: int | None = None,
                        target: str | None = None) -> DataFrame:
    """Per micro-batch, its categories ranked by order count (descending, ties by
    category). Batches without orders store nothing. Each batch stores its counts under
    its batch id; ranks come from a window partitioned by batch id."""
    target = target or run_dir(spark, "order_batch_ranking")
    out = f"{target}/counts"

    def handle(parsed: DataFrame, batch_id: int) -> None:
        orders = parsed.where("is_order")
        if orders.isEmpty():
            return
        write_batch(orders.groupBy("category").agg(F.count(F.lit(1)).alias("cnts")), out, batch_id)

    run_order_batches(spark, base, target, handle, max_files)
    if not path_exists(spark, out):
        return spark.createDataFrame([], "batch_id long, rank int, category string, cnts long")
    counts = read_deltas(spark, out, "category string, cnts long")
    w = Window.partitionBy("batch_id").orderBy(F.desc("cnts"), F.asc("category"))
    return counts.select("batch_id", F.row_number().over(w).cast("int").alias("rank"), "category", "cnts")


def order_topic_stream_publish(spark: SparkSession, base: str, topic: str = "orders_clean",
                               max_files: int | None = None, target: str | None = None,
                               servers: str | None = None) -> DataFrame:
    """Republishes valid orders from the orders stream to a clean topic, keyed by buyer
    (UTF-8) with the original value bytes. Each micro-batch's records go to the topic
    folder under its batch id (a replay replaces them) before its offsets are recorded, so
    every order is published exactly once across restarts. With ``servers`` the batch is
    also sent to that Kafka topic, where a replayed batch is sent again (at least once).
    Returns the published records."""
    target = target or run_dir(spark, "order_topic_stream_publish")
    out = f"{target}/topic"

    def handle(parsed: DataFrame, batch_id: int) -> None:
        records = parsed.where("is_order").select(F.encode("buyer", "UTF-8").alias("key"), "value",
                                                  F.lit(topic).alias("topic"))
        write_batch(records, out, batch_id)
        if servers:
            (records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).save())

    run_order_batches(spark, base, target, handle, max_files)
    return read_deltas(spark, out, "key binary, value binary, topic string").where(F.col("topic") == topic).select(
        "key", "value")
