"""Joins of points against inclusive numeric ranges.

Spark plans ``x BETWEEN lo AND hi`` as a nested-loop join. Here ranges are put into buckets, points
and ranges are equi-joined on the bucket, and the ``between`` test runs on the pairs.

``explode_ranges`` has buckets of a single size, which suits disjoint ranges: together they fill every
bucket once. ``range_join`` also takes ranges that overlap and nest. Where these would fill too many
buckets of a single size, there are several sizes, and a range goes into those about as wide as itself,
of which it touches two at most; a point looks into one bucket of each size that occurs.
``aligned_blocks`` cuts ranges so exactly that no ``between`` test is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.ip import ip_number
from tessera.operators.broadcast import bounded_broadcast

UNKNOWN_PROVINCE = "未知"  # the label for an address that no rule covers ("unknown")
SINGLE_SIZE_BUCKETS = 65_536  # disjoint ranges of IPv4 numbers touch so many buckets of 2^16, and one more for each range


def explode_ranges(ranges: DataFrame, lo: str, hi: str, bits: int = 16) -> DataFrame:
    return ranges.withColumn(
        "_bucket", F.explode(F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))))


def range_join(points: DataFrame, x: str, ranges: DataFrame, lo: str, hi: str,
               how: str = "left", bits: int = 16, broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``points`` joined with every range where lo <= x <= hi (``how`` is ``left``
    or ``inner``). Overlapping ranges each give a row; a NULL x matches nothing. Bounds and
    points lie between 0 and 2^62. Buckets hold 2^``bits`` numbers; for ranges that touch too many
    of these, also 16 times as many, and so on.

    With a single size, one outer join gives all rows, and ``points`` is computed once."""
    ranges = ranges.where(F.col(lo) <= F.col(hi))
    touched = F.shiftright(F.col(hi), bits) - F.shiftright(F.col(lo), bits) + 1
    n, buckets = ranges.agg(F.count("*"), F.sum(touched.cast("double"))).first()
    if not n or buckets <= n + SINGLE_SIZE_BUCKETS:
        pieces = bounded_broadcast(explode_ranges(ranges, lo, hi, bits), broadcast_max_rows)
        inside = (F.col(x) >= pieces[lo]) & (F.col(x) <= pieces[hi])
        return points.join(pieces, (F.shiftright(F.col(x), bits) == pieces["_bucket"]) & inside, how).drop("_bucket")

    width = F.length(F.bin(F.col(hi) - F.col(lo)))  # bits that number the places of the range
    sized = ranges.withColumn("_level", F.greatest(F.lit(bits), bits + 4 * F.ceil((width - bits) / 4)).cast("int"))
    levels = sorted(r[0] for r in sized.select("_level").distinct().collect())  # a dozen at most
    both = F.array(F.expr(f"shiftright(`{lo}`, _level)"), F.expr(f"shiftright(`{hi}`, _level)"))
    pieces = bounded_broadcast(sized.withColumn("_bucket", F.explode(F.array_distinct(both))), broadcast_max_rows)
    inside = (F.col(x) >= pieces[lo]) & (F.col(x) <= pieces[hi])
    looking = points.withColumn("_plevel", F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")))
    looking = looking.withColumn("_pbucket", F.expr(f"shiftright(`{x}`, _plevel)"))
    met = (looking.join(pieces, (F.col("_plevel") == pieces["_level"]) & (F.col("_pbucket") == pieces["_bucket"]) & inside)
           .drop("_plevel", "_pbucket", "_level", "_bucket"))
    if how == "inner":
        return met
    alone = points
    for level in levels:
        alone = alone.join(pieces, (pieces["_level"] == level) & (F.shiftright(F.col(x), level) == pieces["_bucket"]) & inside, "left_anti")
    return met.union(alone.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in ranges.schema]))


def aligned_blocks(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """Each range cut into the fewest blocks of 2^level numbers that start at a multiple of their
    size: adds ``level`` and ``block``, the block's place among those of its size. A range of 32-bit
    numbers has 62 at most. x lies in a block if x shifted right by ``level`` is ``block``."""
    start, end = F.col(lo), F.col(hi) + 1
    # all blocks on one side of the middle, the number between the ends with the most trailing zeros, grow towards it
    top = F.length(F.bin(start.bitwiseXOR(end))) - 1
    cut = (ranges.where(start <= F.col(hi)).withColumn("_top", top).withColumn("_end", end)
           .withColumn("_middle", F.expr("shiftleft(shiftright(_end, _top), _top)"))
           .withColumn("_left", F.col("_middle") - start).withColumn("_right", F.col("_end") - F.col("_middle")))
    bits = "filter(sequence(0, _top), k -> shiftright({0}, k) % 2 = 1)"
    left = F.expr(f"transform({bits.format('_left')}, k -> struct(k AS level, shiftright(_middle, k) - shiftright(_left, k) AS block))")
    right = F.expr(f"transform({bits.format('_right')}, k -> struct(k AS level, shiftright(_middle, k) + shiftright(_right, k) - 1 AS block))")
    return cut.select(*ranges.columns, F.inline(F.concat(left, right)))


def assert_disjoint(ranges: DataFrame, lo: str, hi: str, bits: int = 16) -> None:
    """Raises ValueError when two ranges overlap. Overlapping ranges share a bucket, so the
    check is a window per bucket and never gathers all ranges into one task."""
    w = Window.partitionBy("_bucket").orderBy(F.col(lo), F.col(hi))
    clashes = (explode_ranges(ranges.select(lo, hi), lo, hi, bits)
               .withColumn("_prev_hi", F.lag(hi).over(w))
               .where(F.col("_prev_hi") >= F.col(lo)))
    if clashes.limit(1).count() > 0:
        raise ValueError("range rules overlap; a point would have more than one label")


def ip_labels(spark: SparkSession, ips: DataFrame, rules: DataFrame, label: str = "province",
              default: str | None = UNKNOWN_PROVINCE, ip_col: str = "ip") -> DataFrame:
    """One row per row of ``ips`` (expected distinct) with ``label`` of the rule holding its
    number, or ``default`` when the ip is malformed or in no range. Rules are assumed
    disjoint (see ``assert_disjoint``)."""
    pts = ips.withColumn("_ipn", ip_number(F.col(ip_col)))
    r = rules.select(F.col("ip_lo").alias("_lo"), F.col("ip_hi").alias("_hi"), F.col(label).alias("_label"))
    joined = range_join(pts, "_ipn", r, "_lo", "_hi", how="left")
    return joined.withColumn(label, F.coalesce(F.col("_label"), F.lit(default))).drop("_ipn", "_lo", "_hi", "_label")


def with_ip_label(spark: SparkSession, facts: DataFrame, rules: DataFrame, ip_col: str = "ip",
                  label: str = "province", default: str | None = UNKNOWN_PROVINCE,
                  broadcast_max_rows: int = 2_000_000) -> DataFrame:
    """Adds ``label`` (``default`` when malformed or unmatched) to every fact row.

    When the exploded rules fit the broadcast bound, every fact row probes the broadcast
    buckets directly: a map-side join with no shuffle of the facts. Otherwise the range join
    runs once per distinct ip (shuffling only distinct ips by bucket) and the labels are
    joined back on the ip text, an equi-join that adaptive execution can split when one
    address is hot."""
    r = rules.select(F.col("ip_lo").alias("_lo"), F.col("ip_hi").alias("_hi"), F.col(label).alias("_label"))
    exploded = explode_ranges(r, "_lo", "_hi")
    if exploded.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        pts = facts.withColumn("_ipn", ip_number(F.col(ip_col))).withColumn("_pbucket", F.shiftright("_ipn", 16))
        b = F.broadcast(exploded)
        cond = (pts["_pbucket"] == b["_bucket"]) & (pts["_ipn"] >= b["_lo"]) & (pts["_ipn"] <= b["_hi"])
        joined = pts.join(b, cond, "left")
        out = joined.withColumn(label, F.coalesce(F.col("_label"), F.lit(default)))
        return out.drop("_ipn", "_pbucket", "_bucket", "_lo", "_hi", "_label")
    distinct_ips = facts.select(F.col(ip_col).alias("_ip")).where(F.col("_ip").isNotNull()).distinct()
    mapping = ip_labels(spark, distinct_ips, rules, label, default, ip_col="_ip")
    out = facts.join(mapping, facts[ip_col] == mapping["_ip"], "left").drop("_ip")
    return out.withColumn(label, F.coalesce(F.col(label), F.lit(default)))
