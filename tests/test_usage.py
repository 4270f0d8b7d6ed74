import decimal
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import usage
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql", [("app_usage_summary", "APP_USAGE_SUMMARY_SQL"),
                                     ("app_weight_normalize", "APP_WEIGHT_NORMALIZE_SQL"),
                                     ("unknown_app_usage", "UNKNOWN_APP_USAGE_SQL"),
                                     ("known_app_usage", "KNOWN_APP_USAGE_SQL"),
                                     ("app_usage_full_join", "APP_USAGE_FULL_JOIN_SQL")])
def test_usage_job_matches_sql(spark, base, duck, job, sql):
    assert_same_rows(getattr(usage, job)(spark, base), duck, getattr(usage, sql), digits=6)


def _fold(apps):
    """Straightforward Python version of the profile fold, for checking."""
    p = None
    for t, w in apps:
        sw = sum(w)
        if p is None:
            p = [x / sw for x in w] if sw != 0 else [0.0] * len(w)
            continue
        den = sum(p) + t * sw
        if den != 0:
            p = [(a + t * b) / den for a, b in zip(p, w)]
    return p


def _half_up(x):
    return float(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP))


def test_profile_fold_example(spark):
    # Three made-up apps of one subscriber: (male, female, total duration).
    apps = spark.createDataFrame([("a1", 3.0, 1.0), ("a2", 0.2, 0.8), ("a3", 0.5, 0.5)], "app_id string, male double, female double")
    for c in usage.AGES:
        apps = apps.withColumn(c, F.lit(1.0))
    use = spark.createDataFrame([("20260301", "m1", "a1", 1, 10), ("20260302", "m1", "a2", 1, 4), ("20260301", "m1", "a3", 1, 1)],
                                "day string, mdn string, app_id string, cnt long, duration long")
    row = usage.fold_profiles(use, apps).first()
    assert (round(row.male, 3), round(row.female, 3), row.day) == (0.405, 0.595, "20260302")


def test_profiles_equal_brute_force(spark, base):
    summary = usage.app_usage(spark, base).collect()
    apps = {r.app_id: r for r in spark.read.parquet(f"{base}/app_catalog.parquet").collect()}
    per, last_day = {}, {}
    for r in summary:
        last_day[r.mdn] = max(last_day.get(r.mdn, r.day), r.day)
        if r.app_id in apps:
            per.setdefault(r.mdn, []).append(r)
    got = {r.mdn: r for r in usage.user_profiles(spark, base).collect()}
    assert set(got) == set(per)
    for mdn, rows in per.items():
        rows.sort(key=lambda r: r.app_id)
        def w(r, names):
            a = apps[r.app_id]
            return [getattr(a, n) or 0.0 for n in names]
        sex = _fold([(r.duration, w(r, usage.SEX)) for r in rows])
        age = _fold([(r.duration, w(r, usage.AGES)) for r in rows])
        g = got[mdn]
        assert g.day == last_day[mdn]
        for name, v in zip(usage.SEX + usage.AGES, sex + age):
            at_half = abs(abs(v * 1000 - int(v * 1000)) - 0.5) < 1e-6
            assert abs(getattr(g, name) - _half_up(v)) < 1e-9 or (at_half and abs(getattr(g, name) - v) <= 0.0005001)


def test_profile_export_lines(spark, base, tmp_path):
    lines = usage.profile_export_lines(spark, base, target=str(tmp_path / "p")).collect()
    prof = {r.mdn: r for r in spark.read.parquet(str(tmp_path / "p" / "profiles")).collect()}
    assert len(lines) == len(prof)
    for r in lines:
        f = r.line.split("|")
        assert len(f) == 9
        p = prof[f[0]]
        assert f[1] == p.day and f[2] == f"{p.male:.3f}"


def test_ingest_and_recompress(spark, base, tmp_path):
    src = tmp_path / "logs"
    src.mkdir()
    lines = [r.line for r in spark.read.parquet(f"{base}/usage_lines.parquet").collect()]
    chunks = [lines[i:i + 1500] for i in range(0, len(lines), 1500)]
    watch = tmp_path / "watch"
    watch.mkdir()
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        with open(src / f"usage-{i:05d}.log", "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in chunk))
    os.replace(src / "usage-00000.log", watch / "usage-00000.log")
    usage.ingest_text_files(spark, str(watch), target, ckpt, max_files=1)
    for i in range(1, len(chunks)):
        os.replace(src / f"usage-{i:05d}.log", watch / f"usage-{i:05d}.log")
    table = usage.ingest_text_files(spark, str(watch), target, ckpt, max_files=1)
    got = {(r.file, r.line_no): r.line for r in table.collect()}
    want = {(f"usage-{i:05d}.log", j + 1): x for i, c in enumerate(chunks) for j, x in enumerate(c)}
    assert got == want
    back = usage.recompress_text(spark, str(watch), str(tmp_path / "gz"), "gzip")
    assert sorted(r.line for r in back.collect()) == sorted(lines)
    assert any(f.endswith(".gz") for f in os.listdir(tmp_path / "gz"))
