"""Joins over the order and customer star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.broadcast import join_with_strategy
from tessera.session import read_table

ORDERS_WITH_CUSTOMER_SQL = """
WITH c AS (SELECT c_custkey, arg_max_null(c_name, rn) AS c_name, arg_max_null(c_nationkey, rn) AS c_nationkey,
                  arg_max_null(c_mktsegment, rn) AS c_mktsegment
           FROM (SELECT *, row_number() OVER () AS rn FROM customer) GROUP BY c_custkey)
SELECT o_orderkey, o_custkey, o_totalprice, c_name, c_nationkey, c_mktsegment
FROM orders LEFT JOIN c ON o_custkey = c_custkey
"""


def last_row_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the one stored last (largest file path, then row index within
    the file), found with an aggregate rather than a sort."""
    tagged = df.select(key, *cols, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_at"))
    latest = tagged.groupBy(key).agg(F.max_by(F.struct(*cols), "_at").alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def orders_with_customer(spark: SparkSession, base: str, strategy: str = "auto") -> DataFrame:
    """Every order with its customer's name, nation and segment (nulls when the customer
    is unknown; the last stored row wins for a repeated customer key). Left join on the
    customer key; by default adaptive execution broadcasts the customer side when it is
    small and shuffles both sides otherwise (``strategy`` may force ``broadcast`` behind a
    size check, or ``merge``)."""
    customers = last_row_per_key(read_table(spark, base, "customer"), "c_custkey",
                                 ["c_name", "c_nationkey", "c_mktsegment"])
    orders = read_table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    joined = join_with_strategy(orders, customers, orders["o_custkey"] == customers["c_custkey"], "left", strategy)
    return joined.select("o_orderkey", "o_custkey", "o_totalprice", "c_name", "c_nationkey", "c_mktsegment")


REGION_NATION_PAIRS_SQL = "SELECT r_regionkey, r_name, n_nationkey, n_name FROM region, nation"


def region_nation_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every (region, nation) pair of the two dimension tables."""
    regions = read_table(spark, base, "region").select("r_regionkey", "r_name")
    nations = read_table(spark, base, "nation").select("n_nationkey", "n_name")
    return nations.crossJoin(regions).select("r_regionkey", "r_name", "n_nationkey", "n_name")
