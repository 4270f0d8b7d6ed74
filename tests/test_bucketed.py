from tessera.operators import cells as C
from tessera.operators.bucketed import BucketedCells
from tessera.plans import store
from tests.compare import assert_same_rows, rows_of_spark

SCHEMA = "row_key string, family string, qualifier string, version long, value string"


def test_bucketed_puts(spark, base, duck):
    assert_same_rows(store.cells_put_bucketed(spark, base), duck, store.CELLS_APPLY_PUTS_SQL)


def test_only_the_puts_are_shuffled(spark, tmp_path):
    cells = spark.range(3000).selectExpr("string(id % 700) row_key", "'f2' family", "'name' qualifier", "id version", "string(id) value")
    puts = spark.range(3000, 3100).selectExpr("string(id % 900) row_key", "'f2' family", "'name' qualifier", "id version", "string(-id) value")
    kept = BucketedCells(spark, str(tmp_path / "s"), buckets=4)
    kept.load(cells)
    merged = kept.merged(puts, {"f2": 2})
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    want = rows_of_spark(C.apply_puts(cells, puts, {"f2": 2}))
    assert rows_of_spark(merged.drop("state")) == want
    kept.put(puts, {"f2": 2})
    assert rows_of_spark(kept.read()) == want
    files = [f.name for f in next((tmp_path / "s").glob("000000001-*")).glob("*.parquet")]
    assert len(files) == 4  # one for each bucket


def test_a_put_replaces_its_version_and_a_half_written_state_is_passed_over(spark, tmp_path):
    kept = BucketedCells(spark, str(tmp_path / "s"), buckets=2)
    assert not kept.exists()
    kept.load(spark.createDataFrame([("r", "f", "q", 1, "z"), ("r", "f", "q", 1, "z"), ("r", "f", "q", 2, "b")], SCHEMA))
    kept.put(spark.createDataFrame([("r", "f", "q", 1, "a"), ("r", "f", "q", 1, "c"), ("s", "f", "q", 1, None)], SCHEMA), {})
    (tmp_path / "s" / "000000002-9-cutshort").mkdir()
    again = BucketedCells(spark, str(tmp_path / "s"))
    assert again.buckets == 2
    assert {tuple(r) for r in again.read().collect()} == {("r", "f", "q", 1, "c"), ("r", "f", "q", 2, "b"), ("s", "f", "q", 1, None)}
