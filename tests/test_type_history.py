import datetime
import json

from tessera.plans.type_history import type_readings


def test_types_follow_changes_in_any_order(spark, tmp_path):
    # made-up readings at hours 0 to 9 of two pieces of equipment, one of them without a type
    start = datetime.datetime(2026, 3, 1)
    hour = datetime.timedelta(hours=1)

    def publish(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def message(i, equipment):
        value = json.dumps({"v": i, "orgId": "o", "devId": "d", "equipmentId": equipment, "t": "0"}).encode()
        return ("iot", 0, i + (100 if equipment == "b" else 0), value, start + i * hour)

    messages = "topic string, partition int, offset bigint, value binary, timestamp timestamp"
    changes = "equipment_id string, since timestamp, op string"
    target = str(tmp_path / "run")

    def run():
        found = type_readings(spark, str(tmp_path / "messages"), str(tmp_path / "changes"), target, max_files=1).collect()
        return {(r["equipment_id"], int(r["v"])): r["op"] for r in found}

    def expected(n, *changed):
        return {("a", i): next((op for at, op in reversed(changed) if i >= at), None) for i in range(n)} | {("b", i): None for i in range(n)}

    publish("messages", [message(i, e) for i in range(5) for e in "ab"], messages)
    publish("changes", [("a", start + hour, "AVG")], changes)
    assert run() == expected(5, (1, "AVG"))
    publish("changes", [("a", start + 7 * hour, "MIN")], changes)
    publish("changes", [("a", start + 3 * hour, "MAX"), ("c", start, "SUM")], changes)  # late, and between two others
    publish("messages", [message(i, e) for i in range(3, 10) for e in "ab"], messages)  # some are delivered again
    assert run() == expected(10, (1, "AVG"), (3, "MAX"), (7, "MIN"))
    assert run() == expected(10, (1, "AVG"), (3, "MAX"), (7, "MIN"))
