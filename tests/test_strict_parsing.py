"""Inputs that loose patterns let through or stumble over. All records are made up for the test."""

from pyspark.sql import functions as F
from tessera.operators.cells import apply_puts
from tessera.sources.keyvalue import read_map_file, read_sequence_file, whole_number_key, write_map_file, write_sequence_file
from tessera.sources.topics import valid_orders, with_reading_fields
from tessera.streaming.sources import table_stream


def records(spark, values):
    rows = [("t", 0, i, bytearray(v if isinstance(v, bytes) else v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").withColumn("timestamp", F.current_timestamp())


def test_orders_beside_bad_bytes(spark):
    values = ["b 1.1.1.1 c i 5.25", "b 1.1.1.1 c i 5.25\n", b"b 1.1.1.1 \xff i 5.25", b"\xfe"]
    assert [r["offset"] for r in valid_orders(records(spark, values)).collect()] == [0]


def test_readings_keep_their_number_text(spark):
    whole = '{"v":%s,"orgId":%s,"devId":"d: 5,","equipmentId":7,"t":12.50}'
    good = [whole % ("0.0001", '"o"'), whole % ("12345678.5", "3"), whole % ('"+4"', '"a\\"b"')]
    bad = [whole % ("1", "true"), whole % ("1", '{"a":1}'), whole % ("1", '""'), whole % ("1e5", '"o"'), good[0] + " x", good[0] + good[1],
           f"[{good[0]}]", good[0].replace('"', "'"), b'{"v":"\xff"}', ""]
    good += [good[0].replace("{", '{"x":1,"x":{"v":[2,3]},', 1), good[0] + " \n"]  # an extra field may repeat
    bad += [good[0] + "," + good[1], good[0] + "] x", good[0][:-1], good[0][:-3], whole % ("01", '"o"'), whole % ("NaN", '"o"'), "null", "{}", "5"]
    found = with_reading_fields(records(spark, good + bad)).orderBy("offset").collect()
    assert [r["good"] for r in found] == [True] * len(good) + [False] * len(bad)
    assert [(r["v"], r["org_id"], r["dev_id"], r["equipment_id"], r["t"]) for r in found[:3]] == [
        (0.0001, "o", "d: 5,", "7", "12.50"), (12345678.5, "3", "d: 5,", "7", "12.50"), (4.0, 'a"b', "d: 5,", "7", "12.50")]


def test_keys_of_any_size_in_key_value_files(spark, tmp_path):
    keys = [-(2 ** 63), -5, 0, 7, 2 ** 31, 2 ** 63 - 1]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, v string")
    write_sequence_file(df, "k", "v", str(tmp_path / "seq"))
    write_map_file(df, "k", "v", str(tmp_path / "map"), partitions=2)
    for back in (read_sequence_file(spark, str(tmp_path / "seq")), read_map_file(spark, str(tmp_path / "map"))):
        assert sorted((r[0], r[1]) for r in back.select(whole_number_key(F.col("key")), "value").collect()) == [(k, str(k)) for k in keys]


def test_a_put_may_store_null(spark):
    schema = "row_key string, family string, qualifier string, version bigint, value string"
    store, puts = spark.createDataFrame([("r", "f", "q", 1, "old")], schema), spark.createDataFrame([("r", "f", "q", 1, None)], schema)
    assert [r["value"] for r in apply_puts(store, puts, {"f": 3}).collect()] == [None]


def test_old_files_are_streamed(spark, tmp_path):
    import os
    folder = tmp_path / "files"
    for i in range(3):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(str(folder))
    files = sorted(folder.glob("*.parquet"))
    os.utime(files[0], (1, 1))
    out = str(tmp_path / "out")
    query = (table_stream(spark, str(folder), 1).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_messages_are_parsed_once(spark):
    found = with_reading_fields(records(spark, ["{}"])).where("good and v > 1").groupBy("equipment_id").agg(F.max("v"), F.max("org_id"), F.min("t"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
