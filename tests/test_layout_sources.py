from pyspark.sql import functions as F

from tessera.operators.layout import secondary_sort, total_order
from tessera.sources.delimited import parse_delimited, read_delimited, write_delimited
from tessera.streaming.sinks import topic_sink
from tessera.streaming.sources import text_stream
from tests.compare import rows_of_spark


def test_secondary_sort_first_rows(spark, base):
    readings = spark.read.parquet(f"{base}/device_messages.parquet")
    from tessera.sources.topics import good_readings
    g = good_readings(readings).select("equipment_id", "v", "partition", "offset")
    firsts = secondary_sort(g, "equipment_id", [("v", False), ("partition", True), ("offset", True)], first_only=True)
    want = g.groupBy("equipment_id").agg(F.max("v").alias("v"))
    assert rows_of_spark(firsts.select("equipment_id", "v")) == rows_of_spark(want)
    grouped = secondary_sort(g, "equipment_id", [("v", False)])
    assert grouped.count() == g.count()


def test_total_order_is_sorted_end_to_end(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    rows = total_order(df, ["x"], 4).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r.x)
    seq = [x for f in sorted(by_file) for x in sorted(by_file[f])]
    assert seq == sorted(seq) and len(by_file) == 4


def test_delimited_round_trip(spark, tmp_path):
    # Made-up people rows, one short and one with a non-numeric age.
    lines = spark.createDataFrame([("1,ann,30,98.5",), ("2,bob,x,70",), ("3,cy",)], "value string")
    people = parse_delimited(lines, ",", [("id", 0, "bigint"), ("name", 1, "string"), ("age", 2, "int"), ("fv", 3, "double")])
    assert [tuple(r) for r in people.collect()] == [(1, "ann", 30, 98.5), (2, "bob", None, 70.0), (3, "cy", None, None)]
    write_delimited(people, str(tmp_path / "out"), "|")
    back = read_delimited(spark, str(tmp_path / "out"), "|",
                          [("id", 0, "bigint"), ("name", 1, "string"), ("age", 2, "int"), ("fv", 3, "double")])
    assert rows_of_spark(back) == rows_of_spark(people)


def test_topic_sink_from_text_stream(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("k1 v1\nk2 v2\n", encoding="utf-8")
    lines = text_stream(spark, str(src))
    recs = lines.select(F.encode(F.split("value", " ")[0], "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    q = topic_sink(recs, "clean", str(tmp_path / "ck"), path=str(tmp_path / "topic"))
    q.processAllAvailable()
    q.stop()
    got = sorted((bytes(r.key), bytes(r.value)) for r in spark.read.parquet(str(tmp_path / "topic")).collect())
    assert got == [(b"k1", b"k1 v1"), (b"k2", b"k2 v2")]
