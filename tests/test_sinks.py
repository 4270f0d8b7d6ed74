from tessera.streaming.offsets import ConsumedOffsets
from tessera.streaming.sinks import VersionedTotals, keyed_upserts, latest_per_key


def test_versioned_totals_replay_is_idempotent(spark, tmp_path):
    totals = VersionedTotals(spark, str(tmp_path / "t"), ["k"], ["n"], "k string, n long")
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    b1 = spark.createDataFrame([("a", 5)], "k string, n long")
    totals(b0, 0)
    totals(b1, 1)
    totals(b1, 1)  # the same batch again, as after a restart
    assert {r.k: r.n for r in totals.current().collect()} == {"a": 6, "b": 2}


def test_keyed_upserts_keep_latest(spark, tmp_path):
    sink = keyed_upserts(str(tmp_path / "u"))
    sink(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    sink(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    sink(spark.createDataFrame([("a", 3)], "k string, n long"), 1)
    got = latest_per_key(spark, str(tmp_path / "u"), ["k"], "k string, n long")
    assert {r.k: r.n for r in got.collect()} == {"a": 3, "b": 1}


def test_consumed_offsets_drop_redeliveries(spark, tmp_path):
    consumed = ConsumedOffsets(spark, str(tmp_path / "o"))
    schema = "topic string, partition int, offset long, value string"
    b0 = spark.createDataFrame([("t", 0, 0, "a"), ("t", 0, 1, "b"), ("t", 0, 1, "b"), ("t", 1, 7, "x")], schema)
    fresh0 = consumed.unseen(b0, 0)
    assert fresh0.count() == 3
    consumed.commit(fresh0, 0)
    b1 = spark.createDataFrame([("t", 0, 1, "b"), ("t", 0, 2, "c"), ("t", 1, 7, "x"), ("t", 1, 9, "y")], schema)
    fresh1 = consumed.unseen(b1, 1)
    assert sorted(r.offset for r in fresh1.collect()) == [2, 9]
    consumed.commit(fresh1, 1)
    consumed.commit(consumed.unseen(b1, 1), 1)  # replay of batch 1
    spans = {(r.partition, r.lo, r.hi) for r in consumed.current().collect()}
    assert spans == {(0, 0, 2), (1, 7, 7), (1, 9, 9)}
