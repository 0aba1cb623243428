from pyspark.sql import functions as F

from areahealth.operators import panel


def test_join_spine_zero_fills_and_drops_outside_events(spark):
    spine = spark.createDataFrame([("420540", 2020, 1000)], "codmun string, ano int, populacao bigint")
    counts = spark.createDataFrame([("420540", 2021, 5), ("999999", 2020, 7)], "codmunres string, ano int, obitos_total bigint")
    out = panel.join_spine(spine, counts).collect()
    assert [tuple(r) for r in out] == [("420540", 2020, 1000, 0)]


def test_capacity_missing_area_is_zero_but_empty_snapshot_is_null(spark):
    spine = spark.createDataFrame([("420540", 2020, 1000), ("420541", 2020, 500)], "codmun string, ano int, populacao bigint")
    beds = spark.createDataFrame([("420540", 4.0)], "codmun string, leitos_sus double")
    docs = spark.createDataFrame([], "codmun string, medicos bigint")
    cap = panel.capacity_snapshot(beds, docs)
    got = {r["codmun"]: (r["leitos_sus"], r["medicos"]) for r in panel.join_capacity(spine, cap).collect()}
    assert got == {"420540": (4.0, None), "420541": (0.0, None)}


def test_rates_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(2, 100), (2, 0)], "obitos_infantis bigint, nascidos_vivos bigint")
    assert [r[0] for r in df.select(panel.indicator("tmi")).collect()] == [20.0, None]


def test_indicators_long_keeps_nulls_and_order(spark):
    wide = spark.createDataFrame([("420540", 2020, 1.5, None, 0.7)], "codmun string, ano int, tmi double, rmm double, tmi_suavizado double")
    out = panel.indicators_long(wide, ["tmi", "rmm"]).collect()
    assert [tuple(r) for r in out] == [("420540", 2020, 1, "tmi", 1.5, 0.7), ("420540", 2020, 2, "rmm", None, None)]


def test_latest_slice(spark):
    df = spark.createDataFrame([("a", 2020), ("a", 2022), ("b", 2022)], "codmun string, ano int")
    assert panel.latest_slice(df).count() == 2
    assert panel.latest_slice(df, 2020).count() == 1
