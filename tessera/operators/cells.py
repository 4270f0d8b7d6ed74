"""A wide-column store held as a plain table of cell versions
``(row_key, family, qualifier, version, value)``.

Reads see each cell's largest version unless they ask for history. Mutations take a table of
changes and return the new cell table; nothing is updated in place.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL = ["row_key", "family", "qualifier"]
VERSIONED = CELL + ["version"]
COLUMNS = VERSIONED + ["value"]
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

OPS = {"<": operator.lt, "<=": operator.le, "=": operator.eq, "==": operator.eq,
       "!=": operator.ne, "<>": operator.ne, ">=": operator.ge, ">": operator.gt}


def compare(col: Column, op: str, value) -> Column:
    if op not in OPS:
        raise ValueError(f"unknown comparison {op!r}")
    return OPS[op](col, F.lit(value))


def trimmed(value: Column) -> Column:
    """Without the white space around it."""
    return F.btrim(value, F.lit(" \t\n\v\f\r"))


def as_int(value: Column) -> Column:
    """The value trimmed and read as a whole number, NULL when it is not one."""
    t = trimmed(value)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def as_decimal(value: Column) -> Column:
    t = trimmed(value)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell version (exact repeats collapse)."""
    return cells.select(*COLUMNS).dropDuplicates(VERSIONED)


def current_cells(cells: DataFrame) -> DataFrame:
    """Each cell's largest version and its value. An aggregation with a partial stage, so a
    row with many versions never lands whole in one task."""
    latest = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("_c"))
    return latest.select(*CELL, F.col("_c.version").alias("version"), F.col("_c.value").alias("value"))


def column_name(family: Column | str = "family", qualifier: Column | str = "qualifier") -> Column:
    f = F.col(family) if isinstance(family, str) else family
    q = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    return F.concat_ws(":", f, q)


def pivot_current(current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per row key with the current value of each ``family:qualifier`` column (NULL
    when the row lacks it), as conditional aggregates in one pass."""
    name = column_name()
    aggs = [F.max(F.when(name == c, F.col("value"))).alias(c) for c in columns]
    return current.groupBy("row_key").agg(*aggs)


def rows_passing(current: DataFrame, column: str, test: Column, keep_missing: bool = True) -> DataFrame:
    """Current cells of rows whose ``column`` passes ``test`` (a Column over ``value``);
    rows without the column pass when ``keep_missing``. The row-level outcome is a window
    over the row's own cells (a row holds a handful of columns), so the current cells are
    computed once and not joined with themselves."""
    row = Window.partitionBy("row_key")
    is_col = column_name() == column
    fails = F.max(F.when(is_col & ~F.coalesce(test, F.lit(False)), 1).otherwise(0)).over(row)
    if keep_missing:
        return current.withColumn("_fails", fails).where(F.col("_fails") == 0).drop("_fails")
    passes = F.max(F.when(is_col & F.coalesce(test, F.lit(False)), 1).otherwise(0)).over(row)
    return current.withColumn("_passes", passes).where(F.col("_passes") == 1).drop("_passes")


def rows_with_anchor(current: DataFrame, column: str, test: Column) -> DataFrame:
    """Current cells sharing the version of their row's ``column`` cell when that cell
    passes ``test``; rows without a passing anchor give nothing."""
    anchor = F.max(F.when((column_name() == column) & F.coalesce(test, F.lit(False)), F.col("version"))).over(
        Window.partitionBy("row_key"))
    return current.withColumn("_anchor", anchor).where(F.col("version") == F.col("_anchor")).drop("_anchor")


def version_limit(max_versions: dict[str, int], default_max: int = 3) -> Column:
    """How many versions a cell of the row's family keeps."""
    return F.coalesce(*[F.when(F.col("family") == k, F.lit(v)) for k, v in max_versions.items()], F.lit(default_max))


def apply_puts(store: DataFrame, puts: DataFrame, max_versions: dict[str, int], default_max: int = 3) -> DataFrame:
    """Adds put versions (same version replaces the value; among several puts at one
    version the largest value wins) and keeps the newest ``max_versions[family]`` per cell."""
    p = puts.groupBy(*VERSIONED).agg(F.max("value").alias("_put"), F.lit(True).alias("_is_put"))
    merged = distinct_cells(store).join(p, VERSIONED, "full").select(
        *VERSIONED, F.when(F.col("_is_put"), F.col("_put")).otherwise(F.col("value")).alias("value"))
    w = Window.partitionBy(*CELL).orderBy(F.desc("version"))
    return merged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= version_limit(max_versions, default_max)).drop("_rn")


def apply_deletes(store: DataFrame, targets: DataFrame) -> DataFrame:
    """Removes the newest version of every targeted cell, so an older one shows again. The
    newest version comes from a window over the cell's own versions, so the store is read
    once; targets are the distinct cells of the delete batch."""
    cells = distinct_cells(store)
    hit = targets.select(*CELL).distinct().withColumn("_targeted", F.lit(True))
    newest = F.max("version").over(Window.partitionBy(*CELL))
    flagged = cells.join(hit, CELL, "left").withColumn("_newest", newest)
    doomed = F.coalesce(F.col("_targeted"), F.lit(False)) & (F.col("version") == F.col("_newest"))
    return flagged.where(~doomed).select(*COLUMNS)


def apply_increments(store: DataFrame, increments: DataFrame) -> DataFrame:
    """New counter value per targeted cell: the current value as an integer (0 when absent
    or not an integer) plus the sum of the integer deltas."""
    deltas = increments.groupBy(*CELL).agg(F.sum(F.coalesce(as_int(F.col("value")), F.lit(0))).alias("_d"))
    cur = current_cells(distinct_cells(store)).select(*CELL, as_int(F.col("value")).alias("_v"))
    joined = deltas.join(cur, CELL, "left")
    return joined.select(*CELL, (F.coalesce("_v", F.lit(0)) + F.col("_d")).cast("bigint").alias("value"))


def apply_batch(store: DataFrame, mutations: DataFrame, max_versions: dict[str, int], default_max: int = 3) -> DataFrame:
    """The store after all mutations, applied to each cell one by one in order of version (at
    one version puts first, then increments, then deletes), as a fold over the cell's own rows.

    Of several puts at one version the largest value stays. An increment adds to the newest
    value, or to 0, at its own or the newest version, whichever is later. A delete takes the
    newest version away. In the end a cell keeps its newest ``max_versions[family]`` versions."""
    place = F.when(F.col("op") == "put", 0).when(F.col("op") == "increment", 1).when(F.col("op") == "delete", 2)
    changes = mutations.select(*COLUMNS, place.alias("op")).where(F.col("op").isNotNull() & F.col("version").isNotNull())
    rows = store.select(*COLUMNS, F.lit(None).cast("int").alias("op")).unionByName(changes)
    cells = rows.groupBy(*CELL).agg(
        F.collect_set(F.when(F.col("op").isNull(), F.struct("version", "value"))).alias("kept"),
        F.sort_array(F.collect_set(F.when(F.col("op").isNotNull(), F.struct("version", "op", "value")))).alias("changes"))

    def whole(value: Column) -> Column:
        return F.when(trimmed(value).rlike(INT_PATTERN), trimmed(value).try_cast("decimal(38,0)"))

    def step(kept: Column, change: Column) -> Column:
        newest, added = F.array_max(kept), whole(change["value"])
        adds = change["op"] == 1
        total = (F.coalesce(whole(newest["value"]), F.lit(0).cast("decimal(38,0)")) + added).cast("string")
        at = F.when(adds, F.greatest(change["version"], newest["version"])).otherwise(change["version"])
        put = F.struct(at.alias("version"), F.when(adds, total).otherwise(change["value"]).alias("value"))
        return (F.when(change["op"] == 2, F.filter(kept, lambda c: c["version"] != newest["version"]))
                .when(adds & added.isNull(), kept)
                .otherwise(F.concat(F.filter(kept, lambda c: c["version"] != at), F.array(put))))

    limit = F.coalesce(F.create_map(*[F.lit(x) for pair in max_versions.items() for x in pair])[F.col("family")], F.lit(default_max))
    result = F.slice(F.sort_array(F.aggregate("changes", F.col("kept"), step), asc=False), F.lit(1), limit)
    return cells.select(*CELL, F.explode(result).alias("c")).select(*CELL, "c.version", "c.value")


def version_history(cells: DataFrame, n: int) -> DataFrame:
    """Each cell's ``n`` newest versions with rank 1 for the newest."""
    w = Window.partitionBy(*CELL).orderBy(F.desc("version"))
    return cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def rows_to_cells(df: DataFrame, key: str, family: str, version: int | Column, columns: Sequence[str]) -> DataFrame:
    """Bulk load: one cell per non-null value of ``columns``, values as text, keyed by
    ``key`` written in decimal/text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("q"), F.col(c).cast("string").alias("v")) for c in columns])
    v = version if isinstance(version, Column) else F.lit(version)
    return (df.where(F.col(key).isNotNull())
            .select(F.col(key).cast("string").alias("row_key"), F.explode(pairs).alias("_p"))
            .where(F.col("_p.v").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("_p.q").alias("qualifier"),
                    v.cast("bigint").alias("version"), F.col("_p.v").alias("value")))


class Leaf:
    """A test of one column: a typed comparison (``cast='int'``) or a regular expression
    (``op='regex'``, found anywhere unless anchored). A row without the column passes."""

    def __init__(self, column: str, op: str, value, cast: str | None = None):
        self.column, self.op, self.value, self.cast = column, op, value, cast

    def columns(self) -> list[str]:
        return [self.column]

    def test(self, pivoted: DataFrame) -> Column:
        v = F.col(f"`{self.column}`")
        if self.op == "regex":
            check = v.rlike(self.value)
        else:
            typed = as_int(v) if self.cast == "int" else (as_decimal(v) if self.cast == "double" else v)
            check = compare(typed, self.op, self.value)
        return F.when(v.isNull(), F.lit(True)).otherwise(F.coalesce(check, F.lit(False)))


class AllOf:
    def __init__(self, *parts):
        self.parts = parts

    def columns(self) -> list[str]:
        return sorted({c for p in self.parts for c in p.columns()})

    def test(self, pivoted: DataFrame) -> Column:
        out = None
        for p in self.parts:
            t = p.test(pivoted)
            out = t if out is None else (out & t)
        return out


class AnyOf:
    def __init__(self, *parts):
        self.parts = parts

    def columns(self) -> list[str]:
        return sorted({c for p in self.parts for c in p.columns()})

    def test(self, pivoted: DataFrame) -> Column:
        out = None
        for p in self.parts:
            t = p.test(pivoted)
            out = t if out is None else (out | t)
        return out


def rows_matching(current: DataFrame, predicate) -> DataFrame:
    """Current cells of rows for which ``predicate`` (Leaf/AllOf/AnyOf) holds. The tested
    columns are spread over the row's cells with a window per row key; a row holding none
    of them passes, as every leaf does."""
    row = Window.partitionBy("row_key")
    name = column_name()
    spread = current
    for c in predicate.columns():
        spread = spread.withColumn(c, F.max(F.when(name == c, F.col("value"))).over(row))
    kept = spread.where(predicate.test(spread))
    return kept.select(*current.columns)
