import numpy as np

from tessera.plans import relational, wine
from tests.compare import assert_same_rows


def test_relational_jobs_match_sql(spark, base, duck):
    assert_same_rows(relational.orders_with_customer(spark, base), duck, relational.ORDERS_WITH_CUSTOMER_SQL)
    assert_same_rows(relational.region_nation_pairs(spark, base), duck, relational.REGION_NATION_PAIRS_SQL)


def test_last_customer_row_wins(spark, tmp_path):
    # Made-up customers with a repeated key.
    df = spark.createDataFrame([(1, "first", 1, "A"), (2, "b", 2, "B"), (1, "second", 3, "C")],
                               "c_custkey long, c_name string, c_nationkey int, c_mktsegment string")
    df.coalesce(1).write.parquet(str(tmp_path / "c"))
    got = relational.last_row_per_key(spark.read.parquet(str(tmp_path / "c")), "c_custkey", ["c_name"])
    assert {r.c_custkey: r.c_name for r in got.collect()} == {1: "second", 2: "b"}


def test_wine_fit_equals_least_squares(spark, base, tmp_path):
    terms = {r.term: r.value for r in wine.wine_quality_fit(spark, base, str(tmp_path / "m")).collect()}
    rows = wine.complete_samples(spark, base).toPandas()
    X = np.column_stack([np.ones(len(rows))] + [rows[f].to_numpy() for f in wine.FEATURES])
    y = rows["quality"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert abs(terms["intercept"] - beta[0]) <= 1e-6 * max(1, abs(beta[0]))
    for f, b in zip(wine.FEATURES, beta[1:]):
        assert abs(terms[f] - b) <= 1e-6 * max(1e-3, abs(b)), f
    rmse = np.sqrt(np.mean((X @ beta - y) ** 2))
    assert abs(terms["rmse"] - rmse) <= 1e-6 * rmse
    scored = wine.wine_quality_predict(spark, base, str(tmp_path / "m")).toPandas()
    Xs = np.column_stack([np.ones(len(scored))] + [scored[f].to_numpy() for f in wine.FEATURES])
    assert np.allclose(scored["prediction"].to_numpy(), Xs @ beta, rtol=1e-6)
