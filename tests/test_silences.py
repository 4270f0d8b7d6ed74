from tessera.plans import silences
from tests.compare import assert_same_rows
from tests.streams import publish, split_table


def test_silences_match_sql_after_a_restart(spark, base, duck, tmp_path):
    work, target = str(tmp_path / "data"), str(tmp_path / "run")
    files = split_table(spark, base, "device_messages", work, 4)
    publish(files[2:], work, "device_messages")  # out of order
    silences.equipment_silence_alerts(spark, work, max_files=1, target=target)
    publish(files[:2], work, "device_messages")
    found = silences.equipment_silence_alerts(spark, work, max_files=1, target=target)
    assert_same_rows(found, duck, silences.EQUIPMENT_SILENCE_ALERTS_SQL)
    assert found.count() > 0
    # the last alert on each silence that still stands tells how it ended
    raised = spark.read.schema(silences.ALERTS).option("basePath", f"{target}/alerts").parquet(f"{target}/alerts").drop("batch_id")
    assert found.exceptAll(raised).count() == 0


def test_one_limit_is_no_silence(spark):
    spans = spark.createDataFrame([("a", 0, 0, 5), ("a", 1, 15, 15), ("a", 2, 26, 26), ("b", 3, 36, 36), ("c", 3, 37, 37)], silences.SPANS)
    rows = silences.silences(spans, 10).collect()
    assert [(r["equipment_id"], r["last_seen"].microsecond, r["resumed_at"] and r["resumed_at"].microsecond) for r in sorted(rows)] == [
        ("a", 15, 26), ("a", 26, None)]
