import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.plans import store
from tests.compare import assert_same_rows

CASES = [
    ("cells_latest_rows", "CELLS_LATEST_ROWS_SQL"), ("cells_export_lines", "CELLS_EXPORT_LINES_SQL"),
    ("cells_apply_puts", "CELLS_APPLY_PUTS_SQL"), ("cells_apply_deletes", "CELLS_APPLY_DELETES_SQL"),
    ("cells_apply_increments", "CELLS_APPLY_INCREMENTS_SQL"), ("cells_get_rows", "CELLS_GET_ROWS_SQL"),
    ("cells_version_history", "CELLS_VERSION_HISTORY_SQL"), ("cells_key_range_scan", "CELLS_KEY_RANGE_SCAN_SQL"),
    ("cells_keys_only", "CELLS_KEYS_ONLY_SQL"), ("cells_page_rows", "CELLS_PAGE_ROWS_SQL"),
    ("cells_page_columns", "CELLS_PAGE_COLUMNS_SQL"), ("cells_count_sum", "CELLS_COUNT_SUM_SQL"),
    ("cells_bulk_load", "CELLS_BULK_LOAD_SQL"), ("cells_row_filter", "CELLS_ROW_FILTER_SQL"),
    ("cells_prefix_filter", "CELLS_PREFIX_FILTER_SQL"), ("cells_family_filter", "CELLS_FAMILY_FILTER_SQL"),
    ("cells_qualifier_filter", "CELLS_QUALIFIER_FILTER_SQL"), ("cells_value_filter", "CELLS_VALUE_FILTER_SQL"),
    ("cells_column_value_filter", "CELLS_COLUMN_VALUE_FILTER_SQL"),
    ("cells_column_value_exclude", "CELLS_COLUMN_VALUE_EXCLUDE_SQL"),
    ("cells_dependent_filter", "CELLS_DEPENDENT_FILTER_SQL"), ("cells_combined_filter", "CELLS_COMBINED_FILTER_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_store_job_matches_sql(spark, base, duck, job, sql):
    assert_same_rows(getattr(store, job)(spark, base), duck, getattr(store, sql))


SCHEMA = "row_key string, family string, qualifier string, version long, value string"


def test_delete_uncovers_older_version(spark):
    cells = spark.createDataFrame([("r1", "f2", "age", 3, "30"), ("r1", "f2", "age", 2, "29"), ("r2", "f2", "age", 1, "5")], SCHEMA)
    targets = spark.createDataFrame([("r1", "f2", "age", 99, None), ("r9", "f2", "age", 1, None)], SCHEMA)
    left = C.current_cells(C.apply_deletes(cells, targets)).collect()
    assert {(r.row_key, r.value) for r in left} == {("r1", "29"), ("r2", "5")}


def test_count_sum_example(spark):
    cells = spark.createDataFrame([("a", "f3", "visits", 1, "1.5"), ("b", "f3", "visits", 1, "x"),
                                   ("c", "f3", "visits", 1, "2")], SCHEMA)
    cur = C.current_cells(cells)
    out = cur.agg(F.count(F.lit(1)), F.sum(F.coalesce(C.as_decimal(F.col("value")), F.lit(0.0)))).first()
    assert (out[0], out[1]) == (3, 3.5)


def test_count_sum_rejects_empty_names(spark, base):
    with pytest.raises(ValueError):
        store.cells_count_sum(spark, base, family="")


def test_page_columns_example(spark):
    cells = spark.createDataFrame([("r", "f1", "id", 1, "1"), ("r", "f2", "addr", 1, "a"), ("r", "f2", "age", 1, "3"),
                                   ("r", "f2", "name", 1, "n")], SCHEMA)
    from pyspark.sql.window import Window
    w = Window.partitionBy("row_key").orderBy("family", "qualifier")
    got = C.current_cells(cells).withColumn("p", F.row_number().over(w)).where("p > 2 AND p <= 4").collect()
    assert sorted(r.qualifier for r in got) == ["age", "name"]


def test_paging_visits_every_row_once(spark, small_base):
    seen, after = [], None
    total = spark.read.parquet(f"{small_base}/wide_cells.parquet").select("row_key").distinct().count()
    while True:
        page = store.cells_page_rows(spark, small_base, n=40, after=after)
        keys = sorted({r.row_key for r in page.select("row_key").collect()})
        if not keys:
            break
        seen += keys
        after = keys[-1]
    assert len(seen) == len(set(seen)) == total
