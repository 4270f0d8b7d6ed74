import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import members
from tessera.sources.keyvalue import read_sequence_file, whole_number_key
from tessera.sources.nested_text import parse_nested_text, to_nested_text
from tests.compare import assert_same_rows, rows_of_spark

CASES = [("members_by_score", "MEMBERS_BY_SCORE_SQL"), ("high_score_members", "HIGH_SCORE_MEMBERS_SQL"),
         ("member_subject_rows", "MEMBER_SUBJECT_ROWS_SQL"), ("members_with_subject", "MEMBERS_WITH_SUBJECT_SQL"),
         ("member_subject_counts", "MEMBER_SUBJECT_COUNTS_SQL"), ("member_locations", "MEMBER_LOCATIONS_SQL"),
         ("member_family_lookup", "MEMBER_FAMILY_LOOKUP_SQL"), ("member_info_fields", "MEMBER_INFO_FIELDS_SQL"),
         ("distinct_subjects", "DISTINCT_SUBJECTS_SQL"), ("member_zip_by_position", "MEMBER_ZIP_BY_POSITION_SQL")]


@pytest.mark.parametrize("job,sql", CASES)
def test_member_job_matches_sql(spark, base, duck, job, sql):
    assert_same_rows(getattr(members, job)(spark, base), duck, getattr(members, sql))


def test_members_by_score_order(spark, base):
    rows = members.members_by_score(spark, base, n=25).collect()
    assert [r.pos for r in rows] == list(range(1, 26))


def test_partitioned_write_round_trip(spark, base, tmp_path):
    back = members.members_partitioned_write(spark, base, target=str(tmp_path / "t"))
    src = members.members(spark, base).select(
        "member_id", "name", "age", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ["state", "city"]])
    assert rows_of_spark(back) == rows_of_spark(src)
    assert os.path.isdir(tmp_path / "t") and any(d.startswith("state=") for d in os.listdir(tmp_path / "t"))


def test_json_round_trip_and_refusal(spark, base, tmp_path):
    target = str(tmp_path / "j")
    back = members.member_json_roundtrip(spark, base, target=target)
    src = members.members(spark, base).select("member_id", "name", F.col("age").cast("bigint"), "sex", "fv", "subjects",
                                              F.date_format("joined_on", "yyyy-MM-dd").alias("joined_on"))
    assert rows_of_spark(back) == rows_of_spark(src)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        members.member_json_roundtrip(spark, base, target=target)
    assert sorted(os.listdir(target)) == before


def test_key_value_round_trip(spark, base, tmp_path):
    target = str(tmp_path / "kv")
    back = members.key_value_file_roundtrip(spark, base, target=target)
    want = members.members(spark, base).where("name IS NOT NULL").select(F.col("member_id").alias("key"),
                                                                           F.col("name").alias("value"))
    assert rows_of_spark(back) == rows_of_spark(want)
    seq = read_sequence_file(spark, f"{target}/seq").withColumn("key", whole_number_key(F.col("key")))
    assert rows_of_spark(seq) == rows_of_spark(want)
    last = None
    for part in sorted(p for p in os.listdir(f"{target}/map") if p.startswith("part-")):
        keys = [k for k, _ in spark.sparkContext.sequenceFile(f"{target}/map/{part}/data").collect()]
        assert keys == sorted(set(keys))
        if keys:
            assert last is None or keys[0] > last
            last = keys[-1]


def test_nested_text_round_trip(spark, base):
    m = members.members(spark, base)
    back = parse_nested_text(to_nested_text(m))
    empty_info = F.col("info")
    want = m.select("member_id", F.coalesce("name", F.lit("")).alias("name"),
                    F.coalesce("subjects", F.array().cast("array<string>")).alias("subjects"),
                    F.coalesce("family_members", F.create_map().cast("map<string,string>")).alias("family_members"),
                    F.when(empty_info.isNotNull(), F.struct(F.col("info.age").alias("age"),
                                                           F.when(F.col("info.sex") != "", F.col("info.sex")).alias("sex"),
                                                           F.when(F.col("info.addr") != "", F.col("info.addr")).alias("addr")))
                    .alias("info"))
    assert rows_of_spark(back) == rows_of_spark(want)


def test_pipe_rows(spark, base):
    out = members.pipe_rows_external(spark, base, command="cat")
    assert out.count() == members.members(spark, base).count()
    upper = members.pipe_rows_external(spark, base, command="tr a-z A-Z")
    assert upper.where(F.col("line").rlike("[a-z]")).count() == 0
