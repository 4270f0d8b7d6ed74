from pyspark.sql import functions as F

from tessera.plans import devices
from tests.compare import assert_same_rows


def test_device_batch_jobs_match_sql(spark, base, duck, tmp_path):
    assert_same_rows(devices.device_message_parse(spark, base, target=str(tmp_path / "p")), duck,
                     devices.DEVICE_MESSAGE_PARSE_SQL)
    assert_same_rows(devices.device_message_enrich(spark, base), duck, devices.DEVICE_MESSAGE_ENRICH_SQL)
    assert_same_rows(devices.message_json_fields(spark, base), duck, devices.MESSAGE_JSON_FIELDS_SQL)
    assert_same_rows(devices.max_reading_per_equipment(spark, base), duck, devices.MAX_READING_PER_EQUIPMENT_SQL)
    assert_same_rows(devices.peak_reading_per_equipment(spark, base), duck, devices.PEAK_READING_PER_EQUIPMENT_SQL)
    assert_same_rows(devices.sum_of_equipment_max(spark, base), duck, devices.SUM_OF_EQUIPMENT_MAX_SQL)


def test_quarantine_holds_the_rest(spark, base, tmp_path):
    good = devices.device_message_parse(spark, base, target=str(tmp_path / "p")).count()
    bad = spark.read.parquet(str(tmp_path / "p" / "quarantine")).count()
    distinct = spark.read.parquet(f"{base}/device_messages.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    assert good + bad == distinct and bad > 0


def test_json_field_sql_function(spark, base):
    devices.message_json_fields(spark, base)
    row = spark.sql("""SELECT json_field('{"orgId":"o1","v":12.5}', 'orgId') a, json_field('{"v":12.5}', 'v') b,
                              json_field('[1]', 'v') c""").first()
    assert (row.a, row.b, row.c) == ("o1", "12.5", None)


def test_total_order_files(spark, base, tmp_path):
    df = devices.readings_total_order(spark, base, n=3, target=str(tmp_path / "sorted"))
    files = df.groupBy("file").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("file").collect()
    assert [r.file for r in files] == [0, 1, 2]
    for a, b in zip(files, files[1:]):
        assert a.hi <= b.lo
    assert df.count() == devices.readings(spark, base).count()


def test_device_streams_match_sql(spark, base, duck, tmp_path):
    assert_same_rows(devices.equipment_tumbling_minutes(spark, base, target=str(tmp_path / "tw")), duck,
                     devices.EQUIPMENT_TUMBLING_MINUTES_SQL)
    assert_same_rows(devices.iot_minute_averages(spark, base, target=str(tmp_path / "iot")), duck,
                     devices.IOT_MINUTE_AVERAGES_SQL)
    cells = spark.read.parquet(str(tmp_path / "iot" / "cells"))
    assert set(r.qualifier for r in cells.select("qualifier").distinct().collect()) == {"v", "t"}


def test_device_streams_survive_restart(spark, base, duck, tmp_path):
    from tests.streams import publish, split_table
    work = str(tmp_path / "data")
    files = split_table(spark, base, "device_messages", work, 3, extra_tables=["equipment_ops"])
    publish(files[:1], work, "device_messages")
    tw, iot = str(tmp_path / "tw"), str(tmp_path / "iot")
    devices.equipment_tumbling_minutes(spark, work, max_files=1, target=tw)
    devices.iot_minute_averages(spark, work, max_files=1, target=iot)
    publish(files[1:], work, "device_messages")
    assert_same_rows(devices.equipment_tumbling_minutes(spark, work, max_files=1, target=tw), duck,
                     devices.EQUIPMENT_TUMBLING_MINUTES_SQL)
    assert_same_rows(devices.iot_minute_averages(spark, work, max_files=1, target=iot), duck,
                     devices.IOT_MINUTE_AVERAGES_SQL)
