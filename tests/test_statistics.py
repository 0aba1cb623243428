import numpy as np
import pytest
from pyspark.sql import functions as F

from areahealth.operators import scaling, smoothing


def test_priors_and_smoothing(spark):
    rows = [("a", "SC", 10.0, 3.0, 100000.0), ("b", "SC", 20.0, 3.0, 100000.0), ("c", "SC", 30.0, 3.0, 100000.0),
            ("d", "SC", 30.0, 3.0, 1000.0), ("e", "SC", 30.0, 3.0, 10000.0), ("f", None, 30.0, 3.0, 1000.0)]
    df = spark.createDataFrame(rows, "codmun string, uf string, r double, e double, d double")
    pri = smoothing.eb_priors(df, "r", "d").collect()
    assert len(pri) == 1 and pri[0]["alpha"] == pytest.approx(4.0) and pri[0]["beta"] == pytest.approx(0.2)
    out = {r["codmun"]: r["r_s"] for r in smoothing.eb_smooth(df, "r", "e", "d", output="r_s").collect()}
    assert out["d"] == pytest.approx(0.0069986, abs=1e-7)
    assert out["e"] == 30.0 and out["f"] == 30.0
    cons = {r["codmun"]: r["r_s"] for r in smoothing.eb_smooth(df, "r", "e", "d", output="r_s", multiplier=10000.0).collect()}
    assert cons["d"] == pytest.approx(23.3333, abs=1e-4)


def test_no_prior_without_spread(spark):
    df = spark.createDataFrame([("a", "SC", 10.0, 1.0, 100.0), ("b", "SC", 10.0, 1.0, 100.0)], "codmun string, uf string, r double, e double, d double")
    assert smoothing.eb_priors(df, "r", "d").count() == 0


def test_smoothed_value_between_raw_and_prior_mean(spark):
    rng = np.random.default_rng(7)
    rows = [(f"a{i}", "SC", float(rng.integers(0, 30)), float(rng.integers(500, 90000))) for i in range(60)]
    df = spark.createDataFrame(rows, "codmun string, uf string, e double, d double").withColumn("r", F.col("e") / F.col("d") * 1000)
    mu = smoothing.eb_priors(df, "r", "d").collect()[0]["mu"]
    for r in smoothing.eb_smooth(df, "r", "e", "d", output="s", multiplier=1000.0).collect():
        lo, hi = sorted((r["r"], mu))
        assert lo - 1e-9 <= r["s"] <= hi + 1e-9


def test_percentile_bounds_and_normalisation(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    b = scaling.percentile_bounds(df, ["x"]).collect()[0]
    assert (b["x_n"], b["x_lo"], b["x_hi"]) == (10, pytest.approx(1.45), pytest.approx(9.55))
    got = {r["x"]: r["x_norm"] for r in scaling.robust_normalize(df, ["x"]).collect()}
    assert got[1.0] == 0.0 and got[10.0] == 1.0
    assert got[2.0] == pytest.approx(0.067901, abs=1e-6) and got[5.0] == pytest.approx(0.438272, abs=1e-6)
    assert all(v == pytest.approx(1 - got[k]) for k, v in ((r["x"], r["x_norm"]) for r in scaling.robust_normalize(df, ["x"], invert=["x"]).collect()))


def test_normalisation_fallbacks(spark):
    nine = spark.createDataFrame([(float(v),) for v in range(9)], "x double")
    assert all(r["x_norm"] is None for r in scaling.robust_normalize(nine, ["x"]).collect())
    flat = spark.createDataFrame([(3.0,)] * 10 + [(None,)], "x double")
    assert [r["x_norm"] for r in scaling.robust_normalize(flat, ["x"]).collect()] == [0.5] * 11


ROWS = [("a", 2020, 0.0, 0.1, 0.9), ("b", 2020, 0.25, 0.2, 1.0), ("c", 2020, 0.5, 0.6, 0.4), ("d", 2020, 0.75, None, 0.3), ("e", 2020, 1.0, 0.9, 0.0)]
SCHEMA = "codmun string, ano int, x1 double, x2 double, x3 double"


def test_smooth_indicators_equals_one_rate_at_a_time(spark):
    from areahealth.operators import smoothing

    rows = [
        ("a", 2021, "SC", 3.0, 1.0, 300.0, 0.5, 2.0, 4000.0),
        ("b", 2021, "SC", 8.0, 4.0, 500.0, 0.2, 1.0, 60000.0),
        ("c", 2022, "SC", 2.0, 1.0, 500.0, 0.9, 3.0, 70000.0),
        ("d", 2022, "SC", None, None, 0.0, None, None, 80000.0),
        ("e", 2022, "RS", 5.0, 2.0, 400.0, 0.1, 1.0, 90000.0),
        ("f", 2022, None, 5.0, 2.0, 400.0, 0.1, 1.0, 5000.0),
    ]
    schema = "codmun string, ano int, uf string, r1 double, n1 double, d1 double, r2 double, n2 double, d2 double"
    df = spark.createDataFrame(rows, schema)
    specs = [("r1", "n1", "d1", 1000.0), ("r2", "n2", "d2", 1.0)]
    together = {r["codmun"]: (r["r1_suavizado"], r["r2_suavizado"]) for r in smoothing.smooth_indicators(df, specs).collect()}
    one = {r["codmun"]: r["r1_suavizado"] for r in smoothing.eb_smooth(df, "r1", "n1", "d1").collect()}
    two = {r["codmun"]: r["r2_suavizado"] for r in smoothing.eb_smooth(df, "r2", "n2", "d2").collect()}
    assert together == {k: (one[k], two[k]) for k in one}
