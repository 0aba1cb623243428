from pyspark.sql import functions as F

from areahealth.functions import catalog
from areahealth.functions.codes import (
    area_code,
    clip_range,
    cluster_label,
    decode_age,
    gauge_band,
    gauge_value,
    icd_category,
    quintile_label,
    region_of_state,
    round_half_even,
    score_band,
    state_of_code,
)


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_code_lists_have_published_sizes():
    assert len(catalog.AVOIDABLE_DEATH_CODES) == 122
    assert len(catalog.SENSITIVE_ADMISSION_CODES) == 83
    assert catalog.DIABETES_CODES == ["E10", "E11", "E12", "E13", "E14"]
    assert len(catalog.STATE_OF_PREFIX) == 27
    assert catalog.INDICATOR_NAMES[:2] == ("tmi", "rmm") and len(catalog.INDICATOR_NAMES) == 15


def test_area_code_keeps_six_characters(spark):
    assert _values(spark, [("4205407",), ("420540",), (None,)], "c string", area_code("c")) == ["420540", "420540", None]


def test_icd_category_upper_cases_without_trimming(spark):
    got = _values(spark, [("i219",), ("R99",), (None,), (" I21",)], "c string", icd_category("c"))
    assert got == ["I21", "R99", None, " I2"]


def test_decode_age(spark):
    rows = [("000",), ("215",), ("400",), ("401",), ("499",), ("503",), ("999",), ("",), (None,), ("abc",)]
    got = _values(spark, rows, "c string", decode_age("c"))
    assert got == [0, 0, 0, 1, 99, 103, 599, None, None, None]


def test_clip_keeps_nulls(spark):
    got = _values(spark, [(-1.0,), (0.4,), (2.0,), (None,)], "x double", clip_range("x", 0.0, 1.0))
    assert got == [0.0, 0.4, 1.0, None]


def test_round_half_even_matches_numpy(spark):
    got = _values(spark, [(0.125,), (0.545,), (2.665,), (2.675,), (None,)], "x double", round_half_even("x"))
    assert got == [0.12, 0.55, 2.66, 2.68, None]


def test_geography_from_code(spark):
    df = spark.createDataFrame([("420540",), ("990000",), (None,)], "c string")
    rows = df.select(state_of_code("c", "??").alias("uf")).select("uf", region_of_state("uf", "Desconhecida")).collect()
    assert [tuple(r) for r in rows] == [("SC", "Sul"), ("??", "Desconhecida"), ("??", "Desconhecida")]


def test_display_labels(spark):
    df = spark.createDataFrame([(0.0, 1, 0), (19.99, 5, 2), (100.0, 0, 5), (None, None, None)], "s double, q int, k int")
    rows = df.select(score_band("s"), quintile_label("q"), cluster_label("k")).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Muito Baixa", "Tipologia 1"),
        (1, "Muito Alta", "Tipologia 3"),
        (5, "N/D", "Tipologia 6"),
        (None, "N/D", None),
    ]


def test_gauge(spark):
    df = spark.createDataFrame([(0.0,), (0.205,), (0.5,), (0.999,), (None,)], "v double")
    rows = df.select(gauge_value("v").alias("g")).select("g", gauge_band("g")).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (21, 2), (50, 3), (99, 5), (None, None)]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("i219", "401")], "c string, a string")
    plan = df.select(icd_category("c"), decode_age("a"), F.col("c"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
