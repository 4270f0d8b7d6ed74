"""Jobs over the versioned wide-column store ``wide_cells`` and its mutation batch
``cell_mutations``: typed views, exports, mutations, scans, filters and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators import cells as C
from tessera.operators.bucketed import BucketedCells
from tessera.session import read_table, run_dir

# Current cells in DuckDB, shared by the DuckDB statements below that check these jobs.
CURRENT_CTE = """
WITH d AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM wide_cells),
cur AS (SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
        FROM d GROUP BY row_key, family, qualifier)
"""
INT_SQL = "CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN TRY_CAST(trim({v}) AS BIGINT) END"

KNOWN_COLUMNS = [("f1:id", "id", "bigint"), ("f2:name", "name", None), ("f2:age", "age", "bigint"),
                 ("f2:addr", "addr", None), ("f2:email", "email", None), ("f3:visits", "visits", "bigint")]


def store(spark: SparkSession, base: str) -> DataFrame:
    return C.distinct_cells(read_table(spark, base, "wide_cells"))


def current(spark: SparkSession, base: str) -> DataFrame:
    return C.current_cells(read_table(spark, base, "wide_cells"))  # repeated rows don't change a maximum


def mutations(spark: SparkSession, base: str, op: str) -> DataFrame:
    return read_table(spark, base, "cell_mutations").where(F.col("op") == op).select(*C.COLUMNS).distinct()


def _pivot(cur_sql_value: str, name: str) -> str:
    return f"max(CASE WHEN family || ':' || qualifier = '{name}' THEN {cur_sql_value} END)"


CELLS_LATEST_ROWS_SQL = CURRENT_CTE + "SELECT row_key, " + ", ".join(
    (INT_SQL.format(v=_pivot("value", c)) if t else _pivot("value", c)) + f" AS {a}" for c, a, t in KNOWN_COLUMNS
) + " FROM cur GROUP BY row_key"


def cells_latest_rows(spark: SparkSession, base: str) -> DataFrame:
    """The store as a typed table: one row per row key with the current value of each
    known column; whole numbers are trimmed and cast, text kept as stored."""
    pivoted = C.pivot_current(current(spark, base), [c for c, _, _ in KNOWN_COLUMNS])
    return pivoted.select("row_key", *[(C.as_int(F.col(f"`{c}`")) if t else F.col(f"`{c}`")).alias(a)
                                       for c, a, t in KNOWN_COLUMNS])


CELLS_EXPORT_LINES_SQL = CURRENT_CTE + "SELECT concat_ws('|', row_key, " + ", ".join(
    f"coalesce({_pivot('value', c)}, '')" for c, _, _ in KNOWN_COLUMNS) + ") AS line FROM cur GROUP BY row_key"


def cells_export_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """``row_key|id|name|age|addr|email|visits`` per row, an empty field for a missing
    column so every line has the same number of fields."""
    cols = columns or [c for c, _, _ in KNOWN_COLUMNS]
    pivoted = C.pivot_current(current(spark, base), cols)
    return pivoted.select(F.concat_ws("|", F.col("row_key"), *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in cols])
                          .alias("line"))


CELLS_APPLY_PUTS_SQL = """
WITH s AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM wide_cells),
p AS (SELECT row_key, family, qualifier, version, max(value) AS pv FROM
        (SELECT DISTINCT row_key, family, qualifier, version, value FROM cell_mutations WHERE op = 'put')
      GROUP BY 1, 2, 3, 4),
m AS (SELECT coalesce(s.row_key, p.row_key) AS row_key, coalesce(s.family, p.family) AS family,
             coalesce(s.qualifier, p.qualifier) AS qualifier, coalesce(s.version, p.version) AS version,
             coalesce(p.pv, s.value) AS value
      FROM s FULL OUTER JOIN p ON s.row_key = p.row_key AND s.family = p.family AND s.qualifier = p.qualifier
                              AND s.version = p.version)
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn FROM m)
WHERE rn <= CASE family WHEN 'f1' THEN 3 WHEN 'f2' THEN 3 WHEN 'f3' THEN 1 ELSE 3 END
"""

MAX_VERSIONS = {"f1": 3, "f2": 3, "f3": 1}


def cells_apply_puts(spark: SparkSession, base: str, max_versions: dict[str, int] | None = None) -> DataFrame:
    """The store after the batch's puts, newest versions per cell up to the family limit."""
    return C.apply_puts(store(spark, base), mutations(spark, base, "put"), max_versions or MAX_VERSIONS)


def cells_put_bucketed(spark: SparkSession, base: str, max_versions: dict[str, int] | None = None,
                       target: str | None = None) -> DataFrame:
    """The same puts merged into a stored table that is bucketed by row key: only the puts are shuffled. The store under
    ``target`` is loaded from the cells once and then goes from batch to batch."""
    kept = BucketedCells(spark, target or run_dir(spark, "cells_put_bucketed"))
    if not kept.exists():
        kept.load(read_table(spark, base, "wide_cells"))
    kept.put(mutations(spark, base, "put"), max_versions or MAX_VERSIONS)
    return kept.read()


CELLS_APPLY_DELETES_SQL = """
WITH s AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM wide_cells),
t AS (SELECT DISTINCT row_key, family, qualifier FROM cell_mutations WHERE op = 'delete'),
n AS (SELECT s.row_key, s.family, s.qualifier, max(s.version) AS version FROM s
      JOIN t USING (row_key, family, qualifier) GROUP BY 1, 2, 3)
SELECT s.* FROM s ANTI JOIN n USING (row_key, family, qualifier, version)
"""


def cells_apply_deletes(spark: SparkSession, base: str) -> DataFrame:
    """The store after column deletes, each removing only its cell's newest version."""
    return C.apply_deletes(store(spark, base), mutations(spark, base, "delete"))


CELLS_APPLY_INCREMENTS_SQL = CURRENT_CTE + f"""
, i AS (SELECT row_key, family, qualifier, sum(coalesce({INT_SQL.format(v='value')}, 0)) AS d FROM
          (SELECT DISTINCT * FROM cell_mutations WHERE op = 'increment') GROUP BY 1, 2, 3)
SELECT i.row_key, i.family, i.qualifier, CAST(coalesce({INT_SQL.format(v='cur.value')}, 0) + i.d AS BIGINT) AS value
FROM i LEFT JOIN cur USING (row_key, family, qualifier)
"""


def cells_apply_increments(spark: SparkSession, base: str) -> DataFrame:
    """New values of the counter cells targeted by increments."""
    return C.apply_increments(store(spark, base), mutations(spark, base, "increment"))


def cells_apply_batch(spark: SparkSession, base: str, max_versions: dict[str, int] | None = None) -> DataFrame:
    """The store after the whole mixed batch of puts, increments and deletes, in version order."""
    return C.apply_batch(read_table(spark, base, "wide_cells"), read_table(spark, base, "cell_mutations"), max_versions or MAX_VERSIONS)


CELLS_GET_ROWS_SQL =CURRENT_CTE + "SELECT * FROM cur WHERE row_key IN (SELECT row_key FROM cell_mutations)"


def cells_get_rows(spark: SparkSession, base: str, keys: list[str] | None = None) -> DataFrame:
    """Current cells of the given row keys (default: every row key of the mutation batch)."""
    if keys is None:
        wanted = read_table(spark, base, "cell_mutations").select("row_key").distinct()
    else:
        wanted = spark.createDataFrame([(k,) for k in keys], "row_key string")
    return current(spark, base).join(wanted, "row_key", "left_semi")


CELLS_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier, version, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM wide_cells)) WHERE rank <= 3
"""


def _key_range(df: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("row_key") >= start)
    if stop is not None:
        df = df.where(F.col("row_key") < stop)
    return df


def cells_version_history(spark: SparkSession, base: str, start: str | None = None, stop: str | None = None,
                          n: int = 3) -> DataFrame:
    """Up to ``n`` newest versions of every cell in [start, stop), rank 1 newest. The key
    range is applied at the scan."""
    cells = _key_range(C.distinct_cells(read_table(spark, base, "wide_cells")), start, stop)
    return C.version_history(cells, n).select(*C.COLUMNS, "rank")


CELLS_KEY_RANGE_SCAN_SQL = CURRENT_CTE + "SELECT * FROM cur"


def cells_key_range_scan(spark: SparkSession, base: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Current cells of rows with start <= row_key < stop (byte order), bounds optional."""
    raw = _key_range(read_table(spark, base, "wide_cells"), start, stop)
    return C.current_cells(C.distinct_cells(raw))


CELLS_KEYS_ONLY_SQL = "SELECT DISTINCT row_key, family, qualifier, version FROM wide_cells"


def cells_keys_only(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "wide_cells").select(*C.VERSIONED).distinct()


CELLS_PAGE_ROWS_SQL = CURRENT_CTE + """
SELECT * FROM cur WHERE row_key IN (SELECT DISTINCT row_key FROM wide_cells ORDER BY row_key LIMIT 1000)
"""


def cells_page_rows(spark: SparkSession, base: str, n: int = 1000, after: str | None = None) -> DataFrame:
    """Current cells of the ``n`` smallest row keys greater than ``after``. The page's last key is found
    first, from the keys alone, and then bounds what is read of the store."""
    raw = read_table(spark, base, "wide_cells")
    if after is not None:
        raw = raw.where(F.col("row_key") > after)
    last = raw.select("row_key").distinct().orderBy("row_key").limit(n).agg(F.max("row_key")).first()[0]
    return C.current_cells(C.distinct_cells(raw.where(F.col("row_key") <= F.lit(last))))


CELLS_PAGE_COLUMNS_SQL = CURRENT_CTE + """
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) AS pos FROM cur)
WHERE pos > 2 AND pos <= 4
"""


def cells_page_columns(spark: SparkSession, base: str, limit: int = 2, offset: int = 2) -> DataFrame:
    """Per row, its current cells in (family, qualifier) order at positions
    offset+1 .. offset+limit."""
    w = Window.partitionBy("row_key").orderBy("family", "qualifier")
    cur = current(spark, base).withColumn("_pos", F.row_number().over(w))
    return cur.where((F.col("_pos") > offset) & (F.col("_pos") <= offset + limit)).drop("_pos")


CELLS_COUNT_SUM_SQL = CURRENT_CTE + """
SELECT count(*) AS count, coalesce(sum(coalesce(CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(trim(value) AS DOUBLE) END, 0)), 0) AS sum
FROM cur WHERE family = 'f3' AND qualifier = 'visits'
"""


def cells_count_sum(spark: SparkSession, base: str, family: str = "f3", qualifier: str = "visits",
                    start: str | None = None, stop: str | None = None) -> DataFrame:
    """Count of rows in [start, stop) holding the cell, and the sum of its current values
    read as decimals (a value that does not parse counts but adds 0)."""
    if not family or not qualifier:
        raise ValueError("family and qualifier must be non-empty")
    raw = _key_range(read_table(spark, base, "wide_cells"), start, stop).where(
        (F.col("family") == family) & (F.col("qualifier") == qualifier))
    cur = C.current_cells(C.distinct_cells(raw))
    return cur.agg(F.count(F.lit(1)).alias("count"),
                   F.coalesce(F.sum(F.coalesce(C.as_decimal(F.col("value")), F.lit(0.0))), F.lit(0.0)).alias("sum"))


def cells_bulk_load(spark: SparkSession, base: str, family: str = "info", version: int = 1) -> DataFrame:
    """Member documents as cells: one cell per non-null name, age, sex, fv, state and city,
    keyed by member id."""
    members = read_table(spark, base, "member_docs")
    return C.rows_to_cells(members, "member_id", family, version, ["name", "age", "sex", "fv", "state", "city"])


CELLS_BULK_LOAD_SQL = """
SELECT CAST(member_id AS VARCHAR) AS row_key, 'info' AS family, q AS qualifier, CAST(1 AS BIGINT) AS version, v AS value
FROM (SELECT member_id, unnest([{'q': 'name', 'v': name}, {'q': 'age', 'v': CAST(age AS VARCHAR)},
        {'q': 'sex', 'v': sex}, {'q': 'fv', 'v': CAST(fv AS VARCHAR)}, {'q': 'state', 'v': state},
        {'q': 'city', 'v': city}], recursive := true) FROM member_docs)
WHERE v IS NOT NULL
"""


def _filtered(spark, base, cond) -> DataFrame:
    return current(spark, base).where(cond)


CELLS_ROW_FILTER_SQL = CURRENT_CTE + "SELECT * FROM cur WHERE row_key < 'm000005000'"


def cells_row_filter(spark: SparkSession, base: str, op: str = "<", key: str = "m000005000") -> DataFrame:
    """Current cells of rows whose key compares to ``key`` by ``op``; the test runs at the
    scan, before the latest-version step."""
    raw = read_table(spark, base, "wide_cells").where(C.compare(F.col("row_key"), op, key))
    return C.current_cells(C.distinct_cells(raw))


CELLS_PREFIX_FILTER_SQL = CURRENT_CTE + "SELECT * FROM cur WHERE starts_with(row_key, 'm0000000')"


def cells_prefix_filter(spark: SparkSession, base: str, prefix: str = "m0000000") -> DataFrame:
    raw = read_table(spark, base, "wide_cells").where(F.col("row_key").startswith(prefix))
    return C.current_cells(C.distinct_cells(raw))


CELLS_FAMILY_FILTER_SQL = CURRENT_CTE + "SELECT * FROM cur WHERE family < 'f2'"


def cells_family_filter(spark: SparkSession, base: str, op: str = "<", family: str = "f2") -> DataFrame:
    raw = read_table(spark, base, "wide_cells").where(C.compare(F.col("family"), op, family))
    return C.current_cells(C.distinct_cells(raw))


CELLS_QUALIFIER_FILTER_SQL = CURRENT_CTE + "SELECT * FROM cur WHERE qualifier = 'age'"


def cells_qualifier_filter(spark: SparkSession, base: str, op: str = "=", qualifier: str = "age") -> DataFrame:
    raw = read_table(spark, base, "wide_cells").where(C.compare(F.col("qualifier"), op, qualifier))
    return C.current_cells(C.distinct_cells(raw))


CELLS_VALUE_FILTER_SQL = CURRENT_CTE + "SELECT * FROM cur WHERE value = '42'"


def cells_value_filter(spark: SparkSession, base: str, op: str = "=", value: str = "42") -> DataFrame:
    """Only the current cells whose value passes (text comparison); older versions are
    never tested, so the filter follows the latest-version step."""
    return _filtered(spark, base, C.compare(F.col("value"), op, value))


CELLS_COLUMN_VALUE_FILTER_SQL = CURRENT_CTE + f"""
SELECT * FROM cur WHERE row_key NOT IN (
  SELECT row_key FROM cur WHERE family = 'f2' AND qualifier = 'age'
    AND NOT coalesce({INT_SQL.format(v='value')} >= 60, false))
"""


def _column_test(column: str, op: str, value: int) -> F.Column:
    return C.compare(C.as_int(F.col("value")), op, value)


def cells_column_value_filter(spark: SparkSession, base: str, column: str = "f2:age", op: str = ">=",
                              value: int = 60) -> DataFrame:
    """Whole rows whose ``column`` (trimmed, as an integer) passes ``op value``; rows
    without the column pass, a non-integer fails."""
    return C.rows_passing(current(spark, base), column, _column_test(column, op, value))


CELLS_COLUMN_VALUE_EXCLUDE_SQL = CELLS_COLUMN_VALUE_FILTER_SQL + " AND NOT (family = 'f2' AND qualifier = 'age')"


def cells_column_value_exclude(spark: SparkSession, base: str, column: str = "f2:age", op: str = ">=",
                               value: int = 60) -> DataFrame:
    """As ``cells_column_value_filter``, without the tested column in the output."""
    rows = C.rows_passing(current(spark, base), column, _column_test(column, op, value))
    return rows.where(C.column_name() != column)


CELLS_DEPENDENT_FILTER_SQL = CURRENT_CTE + f"""
, r AS (SELECT row_key, version FROM cur WHERE family = 'f1' AND qualifier = 'id'
        AND coalesce({INT_SQL.format(v='value')} >= 0, false))
SELECT cur.* FROM cur JOIN r ON cur.row_key = r.row_key AND cur.version = r.version
"""


def cells_dependent_filter(spark: SparkSession, base: str, column: str = "f1:id", op: str = ">=", value: int = 0,
                           drop: bool = False) -> DataFrame:
    """Current cells written together with a passing anchor cell: in each row whose
    current ``column`` passes, the current cells sharing its version."""
    out = C.rows_with_anchor(current(spark, base), column, _column_test(column, op, value))
    return out.where(C.column_name() != column) if drop else out


CELLS_COMBINED_FILTER_SQL = CURRENT_CTE + f"""
, p AS (SELECT row_key, {_pivot('value', 'f2:age')} AS age, {_pivot('value', 'f2:name')} AS name,
               {_pivot('value', 'f2:addr')} AS addr FROM cur GROUP BY row_key),
ok AS (SELECT row_key FROM p WHERE
   ((age IS NULL OR coalesce({INT_SQL.format(v='age')} >= 30, false))
    AND (name IS NULL OR regexp_matches(name, '^Ka')))
   OR (addr IS NULL OR regexp_matches(addr, '^1')))
SELECT cur.* FROM cur JOIN ok USING (row_key)
"""

DEFAULT_PREDICATE = C.AnyOf(C.AllOf(C.Leaf("f2:age", ">=", 30, cast="int"), C.Leaf("f2:name", "regex", "^Ka")),
                            C.Leaf("f2:addr", "regex", "^1"))


def cells_combined_filter(spark: SparkSession, base: str, predicate=None) -> DataFrame:
    """Whole rows matching a nested AND/OR of typed comparisons and regular expressions;
    a leaf whose column the row lacks is true."""
    return C.rows_matching(current(spark, base), predicate or DEFAULT_PREDICATE)


CELLS_ROW_HISTORY_SQL = """
WITH p AS (SELECT row_key, version, """ + ", ".join(
    f"max(CASE WHEN family || ':' || qualifier = '{c}' THEN value END) AS {a}" for c, a, _ in KNOWN_COLUMNS) + """
  FROM wide_cells WHERE family || ':' || qualifier IN (""" + ", ".join(f"'{c}'" for c, _, _ in KNOWN_COLUMNS) + """)
  GROUP BY row_key, version)
SELECT row_key, version AS valid_from, lead(version) OVER w AS valid_to, """ + ", ".join(
    f"last_value({a} IGNORE NULLS) OVER w AS {a}" for _, a, _ in KNOWN_COLUMNS) + """
FROM p WINDOW w AS (PARTITION BY row_key ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def row_history(cells: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per row key and version of any of ``columns`` (``family:qualifier`` to name): the row as it stood
    from ``valid_from`` until just before ``valid_to``.

    The cells are pivoted first, so repeats collapse in the partial aggregation and what is ordered per row key is
    its kept versions. Values travel in structs, which keeps a stored null apart from a column not written yet."""
    name = C.column_name()
    written = [F.max(F.when(name == c, F.struct("value"))).alias(a) for c, a in columns.items()]
    changes = cells.where(name.isin(list(columns))).groupBy("row_key", "version").agg(*written)
    order = Window.partitionBy("row_key").orderBy("version")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stood = [F.last(a, ignorenulls=True).over(so_far)["value"].alias(a) for a in columns.values()]
    return changes.select("row_key", F.col("version").alias("valid_from"), F.lead("version").over(order).alias("valid_to"), *stood)


def cells_row_history(spark: SparkSession, base: str) -> DataFrame:
    """How each row of the store looked between one change and the next; the rows without ``valid_to`` are the current ones."""
    return row_history(read_table(spark, base, "wide_cells"), {c: a for c, a, _ in KNOWN_COLUMNS})
