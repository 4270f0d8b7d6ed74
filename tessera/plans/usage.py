"""Mobile data usage: per-subscriber app summaries, app weight normalisation, user
profiles folded from app weights, catalog joins, and text log ingestion.

A usage line is '|'-separated: 0 subscriber (mdn), 11 start epoch ms, 12 duration ms,
15 app id, among others. Lines with fewer than 16 fields are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import split_fields
from tessera.operators import cells as C
from tessera.operators.broadcast import bounded_broadcast
from tessera.session import read_table, run_dir
from tessera.streaming.sinks import run_until_done
from tessera.streaming.sources import OLDEST_FILE

INT = r"^[+-]?[0-9]+$"
SEX = ["male", "female"]
AGES = ["age1", "age2", "age3", "age4", "age5"]

USAGE_FIELDS_CTE = """
WITH u AS (SELECT line, string_split(line, '|') AS f FROM usage_lines),
k AS (SELECT line, f[1] AS mdn, f[16] AS app_id, f[12] AS start_ms, f[13] AS dur FROM u WHERE len(f) >= 16)
"""


def usage_fields(spark: SparkSession, base: str) -> DataFrame:
    """Lines with at least 16 fields, with mdn, app_id, start_ms and the raw duration."""
    lines = read_table(spark, base, "usage_lines")
    f = split_fields(F.col("line"), r"\|")
    return (lines.withColumn("_f", f).where(F.size("_f") >= 16)
            .select("line", F.get("_f", 0).alias("mdn"), F.get("_f", 15).alias("app_id"),
                    F.get("_f", 11).alias("start_ms"), F.get("_f", 12).alias("dur")))


APP_USAGE_SUMMARY_SQL = USAGE_FIELDS_CTE + f"""
SELECT max(strftime(make_timestamp(CAST(start_ms AS BIGINT) * 1000), '%Y%m%d')) AS day, mdn, app_id, count(*) AS cnt,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(dur, '[+-]?[0-9]+') THEN TRY_CAST(dur AS BIGINT) END), 0) AS BIGINT) AS duration
FROM k WHERE regexp_full_match(start_ms, '[+-]?[0-9]+') AND TRY_CAST(start_ms AS BIGINT) IS NOT NULL GROUP BY mdn, app_id
"""


def app_usage(spark: SparkSession, base: str) -> DataFrame:
    """(day, mdn, app_id, cnt, duration) per subscriber and app: day is the latest UTC
    yyyyMMdd of the start times, cnt the lines, duration the sum of integer durations."""
    u = usage_fields(spark, base)
    start = F.when(F.col("start_ms").rlike(INT), F.col("start_ms").try_cast("bigint"))
    kept = u.withColumn("_start", start).where(F.col("_start").isNotNull())
    dur = F.when(F.col("dur").rlike(INT), F.col("dur").try_cast("bigint"))
    return kept.groupBy("mdn", "app_id").agg(
        F.max(F.date_format(F.timestamp_millis("_start"), "yyyyMMdd")).alias("day"),
        F.count(F.lit(1)).alias("cnt"),
        F.coalesce(F.sum(dur), F.lit(0)).cast("bigint").alias("duration")).select(
        "day", "mdn", "app_id", "cnt", "duration")


def app_usage_summary(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The per-subscriber app summary, also written as ``day|mdn|app_id|cnt|duration``
    text lines."""
    summary = app_usage(spark, base)
    target = target or run_dir(spark, "app_usage_summary")
    summary.select(F.concat_ws("|", *[F.col(c).cast("string") for c in summary.columns]).alias("value")).write.mode(
        "overwrite").text(f"{target}/lines")
    back = spark.read.option("lineSep", "\n").text(f"{target}/lines")
    parts = F.split("value", r"\|", -1)
    return back.select(F.get(parts, 0).alias("day"), F.get(parts, 1).alias("mdn"), F.get(parts, 2).alias("app_id"),
                       F.get(parts, 3).cast("bigint").alias("cnt"), F.get(parts, 4).cast("bigint").alias("duration"))


def _normalized(cols: list[str], scale: int = 3) -> list[Column]:
    ws = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    total = ws[0]
    for w in ws[1:]:
        total = total + w
    return [F.round(F.when(total != 0, w / total), scale).alias(f"{c}_p") for c, w in zip(cols, ws)]


APP_WEIGHT_NORMALIZE_SQL = """
WITH w AS (SELECT app_id, coalesce(male, 0) AS m, coalesce(female, 0) AS f, coalesce(age1, 0) AS a1,
                  coalesce(age2, 0) AS a2, coalesce(age3, 0) AS a3, coalesce(age4, 0) AS a4, coalesce(age5, 0) AS a5
           FROM app_catalog)
SELECT app_id, round(m / nullif(m + f, 0), 3) AS male_p, round(f / nullif(m + f, 0), 3) AS female_p,
       round(a1 / nullif(a1 + a2 + a3 + a4 + a5, 0), 3) AS age1_p, round(a2 / nullif(a1 + a2 + a3 + a4 + a5, 0), 3) AS age2_p,
       round(a3 / nullif(a1 + a2 + a3 + a4 + a5, 0), 3) AS age3_p, round(a4 / nullif(a1 + a2 + a3 + a4 + a5, 0), 3) AS age4_p,
       round(a5 / nullif(a1 + a2 + a3 + a4 + a5, 0), 3) AS age5_p FROM w
"""


def app_weight_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each app's sex weights and age weights divided by their set's sum (nulls as 0),
    rounded half up to 3 places; a set summing to 0 gives nulls."""
    apps = read_table(spark, base, "app_catalog")
    return apps.select("app_id", *_normalized(SEX), *_normalized(AGES))


# ---------------------------------------------------------------- profiles

def _fold_vector(acc: Column, x: Column, names: list[str], first: Column) -> list[Column]:
    """One step of the profile fold for the components ``names``."""
    w = [F.coalesce(x[n], F.lit(0.0)) for n in names]
    p = [acc[n] for n in names]
    sw = w[0]
    for v in w[1:]:
        sw = sw + v
    sp = p[0]
    for v in p[1:]:
        sp = sp + v
    t = x["t"].cast("double")
    den = sp + t * sw
    out = []
    for n, wi, pi in zip(names, w, p):
        start = F.when(sw != 0, wi / sw).otherwise(F.lit(0.0))
        step = F.when(den != 0, (pi + t * wi) / den).otherwise(pi)
        out.append(F.when(first, start).otherwise(step).alias(n))
    return out


def fold_profiles(usage: DataFrame, apps: DataFrame) -> DataFrame:
    """Per mdn, folds its known apps in app_id order into a sex vector and an age vector:
    the first app gives w/sum(w) (zeros if the sum is 0); each later app gives
    (p + t*w) / (sum(p) + t*sum(w)), p unchanged when that is 0, t being the app's total
    duration. ``day`` is the latest day over all of the mdn's usage, unknown apps included;
    mdns without a known app give no row. Unrounded. The list folded per mdn is bounded by
    the catalog size."""
    weights = bounded_broadcast(apps.select("app_id", F.lit(True).alias("_known"), *SEX, *AGES))
    tagged = usage.join(weights, "app_id", "left")
    app = F.when(F.col("_known"), F.struct("app_id", F.col("duration").alias("t"), *SEX, *AGES))
    listed = (tagged.groupBy("mdn")
              .agg(F.max("day").alias("day"), F.sort_array(F.collect_list(app)).alias("apps"))
              .where(F.size("apps") > 0))
    zero = F.struct(F.lit(0).alias("k"), *[F.lit(0.0).alias(n) for n in SEX + AGES])

    def merge(acc, x):
        first = acc["k"] == 0
        return F.struct((acc["k"] + 1).alias("k"), *_fold_vector(acc, x, SEX, first), *_fold_vector(acc, x, AGES, first))

    folded = listed.select("day", "mdn", F.aggregate("apps", zero, merge).alias("p"))
    return folded.select("day", "mdn", *[F.col(f"p.{n}").alias(n) for n in SEX + AGES])


def profiles(spark: SparkSession, base: str) -> DataFrame:
    folded = fold_profiles(app_usage(spark, base), read_table(spark, base, "app_catalog"))
    return folded.select("day", "mdn", *[F.round(n, 3).alias(n) for n in SEX + AGES])


def user_profiles(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Sex and age-band probability vectors per subscriber, rounded half up to 3 places,
    also loaded as cells of family ``draw`` keyed by mdn."""
    prof = profiles(spark, base)
    target = target or run_dir(spark, "user_profiles")
    prof.write.mode("overwrite").parquet(f"{target}/profiles")
    stored = spark.read.parquet(f"{target}/profiles")
    C.rows_to_cells(stored, "mdn", "draw", 1, ["day"] + SEX + AGES).write.mode("overwrite").parquet(f"{target}/cells")
    return stored


def export_profile_cells(cells: DataFrame) -> DataFrame:
    """``mdn|day|male|female|age1..age5`` per subscriber from profile cells; numbers with
    exactly 3 decimals, a missing value as an empty field."""
    cols = ["draw:day"] + [f"draw:{n}" for n in SEX + AGES]
    pivoted = C.pivot_current(C.current_cells(cells), cols)
    nums = [F.coalesce(F.format_string("%.3f", F.col(f"`draw:{n}`").try_cast("double")), F.lit("")) for n in SEX + AGES]
    return pivoted.select(F.concat_ws("|", F.col("row_key"), F.coalesce(F.col("`draw:day`"), F.lit("")), *nums).alias("line"))


def profile_export_lines(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Profiles loaded as cells and exported from them as pipe-separated lines."""
    target = target or run_dir(spark, "profile_export_lines")
    user_profiles(spark, base, target)
    return export_profile_cells(spark.read.parquet(f"{target}/cells"))


# ---------------------------------------------------------------- catalog joins

def _catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, base, "app_catalog").select("app_id"))


UNKNOWN_APP_USAGE_SQL = USAGE_FIELDS_CTE + "SELECT mdn, app_id, line FROM k WHERE app_id NOT IN (SELECT app_id FROM app_catalog)"
KNOWN_APP_USAGE_SQL = USAGE_FIELDS_CTE + "SELECT mdn, app_id, line FROM k WHERE app_id IN (SELECT app_id FROM app_catalog)"


def unknown_app_usage(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed usage lines whose app id is not in the catalog (exact match)."""
    return usage_fields(spark, base).join(_catalog_ids(spark, base), "app_id", "left_anti").select("mdn", "app_id", "line")


def known_app_usage(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed usage lines whose app id is in the catalog."""
    return usage_fields(spark, base).join(_catalog_ids(spark, base), "app_id", "left_semi").select("mdn", "app_id", "line")


APP_USAGE_FULL_JOIN_SQL = USAGE_FIELDS_CTE + """
, c AS (SELECT app_id, count(*) AS lines FROM k GROUP BY app_id)
SELECT c.app_id AS usage_app_id, a.app_id AS catalog_app_id, a.name, coalesce(c.lines, 0) AS lines
FROM c FULL OUTER JOIN app_catalog a ON c.app_id = a.app_id
"""


def app_usage_full_join(spark: SparkSession, base: str) -> DataFrame:
    """Line counts per app beside the catalog, keeping apps seen on only one side."""
    counts = usage_fields(spark, base).groupBy("app_id").agg(F.count(F.lit(1)).alias("lines"))
    apps = read_table(spark, base, "app_catalog").select(F.col("app_id").alias("catalog_app_id"), "name")
    joined = counts.join(apps, counts["app_id"] == apps["catalog_app_id"], "full")
    return joined.select(F.col("app_id").alias("usage_app_id"), "catalog_app_id", "name",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


# ---------------------------------------------------------------- text logs

def ingest_text_files(spark: SparkSession, watch_dir: str, target: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Ingests text files appearing in ``watch_dir`` into the table at ``target``: one row
    per line with its file name and 1-based line number. Each file is read whole (files are
    rolled, so bounded), split at U+000A, and appended through the file sink, whose log
    together with the checkpoint makes every file count exactly once across restarts."""
    reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", OLDEST_FILE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(watch_dir).select(F.col("_metadata.file_name").alias("file"), F.col("value"))
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    lines = (files.where(F.col("value") != "")
             .select("file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
             .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))
    run_until_done(lines.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.parquet(target)


def recompress_text(spark: SparkSession, src: str, dst: str, codec: str = "gzip") -> DataFrame:
    """Rewrites the text files under ``src`` into ``dst`` compressed with ``codec`` (gzip,
    bzip2 or deflate); every line, empty ones included, is kept. Returns the lines read
    back from ``dst``."""
    if codec not in ("gzip", "bzip2", "deflate"):
        raise ValueError(f"unsupported codec {codec!r}")
    spark.read.option("lineSep", "\n").text(src).write.mode("overwrite").option("compression", codec).text(dst)
    return spark.read.option("lineSep", "\n").text(dst).select(F.col("value").alias("line"))
