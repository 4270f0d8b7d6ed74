"""Member documents (nested: subjects array, family map, info struct, location array):
projections, nested-type functions, positional pairing and file round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.positions import with_position
from tessera.session import read_table, run_dir
from tessera.sources import keyvalue
from tessera.streaming.sinks import keyed_upserts, latest_per_key, run_until_done
from tessera.streaming.sources import OLDEST_FILE


def members(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "member_docs")


MEMBERS_BY_SCORE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, member_id) AS INTEGER) AS pos,
       member_id, name, age, fv
FROM member_docs ORDER BY fv DESC NULLS LAST, age ASC NULLS LAST, member_id LIMIT 10
"""


def members_by_score(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` members by score descending, then age ascending, then id (nulls
    last), numbered from 1. A top-n: each task keeps its best n before one merge."""
    order = [F.desc_nulls_last("fv"), F.asc_nulls_last("age"), F.asc("member_id")]
    top = members(spark, base).select("member_id", "name", "age", "fv").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "member_id", "name", "age", "fv")


HIGH_SCORE_MEMBERS_SQL = "SELECT member_id AS id, name AS member_name, fv AS score FROM member_docs WHERE fv > 98"


def high_score_members(spark: SparkSession, base: str, min_fv: float = 98) -> DataFrame:
    return members(spark, base).where(F.col("fv") > min_fv).select(
        F.col("member_id").alias("id"), F.col("name").alias("member_name"), F.col("fv").alias("score"))


MEMBER_SUBJECT_ROWS_SQL = """
SELECT member_id, name, CAST(generate_subscripts(subjects, 1) - 1 AS INTEGER) AS pos, unnest(subjects) AS subject
FROM member_docs
"""


def member_subject_rows(spark: SparkSession, base: str) -> DataFrame:
    return members(spark, base).select("member_id", "name", F.posexplode("subjects").alias("pos", "subject"))


MEMBERS_WITH_SUBJECT_SQL = "SELECT member_id, name FROM member_docs WHERE list_contains(subjects, 'bigdata')"


def members_with_subject(spark: SparkSession, base: str, subject: str = "bigdata") -> DataFrame:
    return members(spark, base).where(F.coalesce(F.array_contains("subjects", subject), F.lit(False))).select(
        "member_id", "name")


MEMBER_SUBJECT_COUNTS_SQL = "SELECT member_id, CAST(len(subjects) AS INTEGER) AS n_subjects FROM member_docs"


def member_subject_counts(spark: SparkSession, base: str) -> DataFrame:
    return members(spark, base).select("member_id", F.when(F.col("subjects").isNotNull(), F.size("subjects"))
                                       .cast("int").alias("n_subjects"))


MEMBER_LOCATIONS_SQL = "SELECT member_id, location[1] AS x, location[2] AS y FROM member_docs"


def member_locations(spark: SparkSession, base: str) -> DataFrame:
    return members(spark, base).select("member_id", F.get("location", 0).alias("x"), F.get("location", 1).alias("y"))


MEMBER_FAMILY_LOOKUP_SQL = """
SELECT member_id, family_members['father'] AS relative FROM member_docs WHERE map_contains(family_members, 'father')
"""


def member_family_lookup(spark: SparkSession, base: str, relation: str = "father") -> DataFrame:
    m = members(spark, base)
    return m.where(F.coalesce(F.map_contains_key("family_members", relation), F.lit(False))).select(
        "member_id", F.try_element_at("family_members", F.lit(relation)).alias("relative"))


MEMBER_INFO_FIELDS_SQL = "SELECT member_id, info.age AS info_age, info.sex AS info_sex, info.addr AS addr FROM member_docs"


def member_info_fields(spark: SparkSession, base: str) -> DataFrame:
    return members(spark, base).select("member_id", F.col("info.age").alias("info_age"),
                                       F.col("info.sex").alias("info_sex"), F.col("info.addr").alias("addr"))


DISTINCT_SUBJECTS_SQL = """
SELECT subject, count(DISTINCT member_id) AS members FROM (SELECT member_id, unnest(subjects) AS subject FROM member_docs)
WHERE subject IS NOT NULL GROUP BY subject
"""


def distinct_subjects(spark: SparkSession, base: str) -> DataFrame:
    pairs = members(spark, base).select("member_id", F.explode("subjects").alias("subject")).where(
        F.col("subject").isNotNull())
    return pairs.groupBy("subject").agg(F.countDistinct("member_id").alias("members"))


MEMBER_ZIP_BY_POSITION_SQL = """
WITH a AS (SELECT member_id, row_number() OVER (ORDER BY member_id) - 1 AS pos FROM member_docs),
b AS (SELECT member_id, row_number() OVER (ORDER BY fv DESC NULLS LAST, member_id) - 1 AS pos FROM member_docs)
SELECT a.pos, a.member_id AS by_id, b.member_id AS by_score FROM a JOIN b USING (pos)
"""


def member_zip_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Pairs the n-th member by id with the n-th member by score (descending, nulls last,
    then id). Positions are computed per range partition plus partition offsets, and the
    two sides are joined on position."""
    m = members(spark, base).select("member_id", "fv")
    left = with_position(m.select("member_id"), [F.asc("member_id")]).select("pos", F.col("member_id").alias("by_id"))
    right = with_position(m, [F.desc_nulls_last("fv"), F.asc("member_id")]).select(
        "pos", F.col("member_id").alias("by_score"))
    return left.join(right, "pos").select("pos", "by_id", "by_score")


def members_partitioned_write(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Creates a table partitioned by state, then city, and inserts members into it by
    position (the trailing two columns choose the partition). Null or empty values land in
    the default partition and read back as null. Returns the table's rows."""
    target = target or run_dir(spark, "members_partitioned_write")
    name = f"members_by_place_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (member_id BIGINT, name STRING, age INT, state STRING, city STRING) "
              f"USING parquet PARTITIONED BY (state, city) LOCATION '{target}'")
    members(spark, base).select("member_id", "name", "age", "state", "city").write.insertInto(name)
    return spark.table(name).select("member_id", "name", "age", "state", "city")


def member_json_roundtrip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Writes members as JSON lines (failing, and leaving the path alone, if it exists) and
    reads them back with an inferred schema."""
    target = target or run_dir(spark, "member_json_roundtrip")
    cols = ["member_id", "name", "age", "sex", "fv", "subjects", "joined_on"]
    members(spark, base).select(*cols).write.mode("errorifexists").json(target)
    back = spark.read.json(target)
    return back.select(F.col("member_id").cast("bigint"), F.col("name").cast("string"), F.col("age").cast("bigint"),
                       F.col("sex").cast("string"), F.col("fv").cast("double"),
                       F.col("subjects").cast("array<string>"), F.col("joined_on").cast("string"))


def key_value_file_roundtrip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Stores (member_id, name) pairs, null names left out, as sequence files and as
    key-sorted map files, and reads both back. Returns the map-file pairs; the sequence
    files are kept beside them under ``seq``."""
    target = target or run_dir(spark, "key_value_file_roundtrip")
    pairs = members(spark, base).where(F.col("name").isNotNull()).select(
        F.col("member_id").alias("key"), F.col("name").alias("value"))
    keyvalue.write_sequence_file(pairs, "key", "value", f"{target}/seq")
    keyvalue.write_map_file(pairs, "key", "value", f"{target}/map")
    back = keyvalue.read_map_file(spark, f"{target}/map")
    return back.select(keyvalue.whole_number_key(F.col("key")).alias("key"), F.col("value").cast("string"))


def pipe_rows_external(spark: SparkSession, base: str, command: str = "cat") -> DataFrame:
    """Sends each partition's members, as tab-separated lines (id, name, age, fv), through
    an external ``command`` and returns the lines it prints. A command that fails fails the job."""
    m = members(spark, base).select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                                        for c in ["member_id", "name", "age", "fv"]]).alias("line"))
    out = m.rdd.map(lambda r: r[0]).pipe(command, checkCode=True)
    return out.map(lambda s: (s,)).toDF("line string")


def avg_age_by_sex_stream(spark: SparkSession, watch_dir: str, target: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Average age and row count per sex over headerless CSV files (name, age, sex) that
    appear in ``watch_dir``, written as SQL over the stream. The complete result is stored
    after every micro-batch; the latest is returned."""
    target = target or run_dir(spark, "avg_age_by_sex_stream")
    reader = spark.readStream.schema("name string, age int, sex string").option("maxFileAge", OLDEST_FILE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    view = f"member_stream_{uuid.uuid4().hex[:8]}"
    reader.csv(watch_dir).createOrReplaceTempView(view)
    agg = spark.sql(f"SELECT sex, avg(age) AS avg_age, count(*) AS n FROM {view} GROUP BY sex")
    run_until_done(agg.writeStream.outputMode("complete").foreachBatch(keyed_upserts(f"{target}/snapshots")),
                   f"{target}/checkpoint")
    return latest_per_key(spark, f"{target}/snapshots", ["sex"], "sex string, avg_age double, n long")
