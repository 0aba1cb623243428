from pyspark.sql import functions as F

from areahealth.operators import events
from areahealth.sources import registries

# Made-up death certificates for the tests; columns arrive in mixed case.
DEATH_SCHEMA = "NUMERODO string, ano int, uf string, codmunres string, IDADE string, causabas string, ASSISTMED string"


def _deaths(spark, rows):
    return registries.deaths(spark.createDataFrame(rows, DEATH_SCHEMA))


def test_years_of_life_lost(spark):
    ages = ["400", "430", "475", "490", None]
    d = _deaths(spark, [(str(i), 2020, "SC", "420540", a, "I219", "1") for i, a in enumerate(ages)])
    row = events.mortality_counts(d).collect()[0]
    assert row["apvp"] == 120.0 and row["obitos_total"] == 5


def test_premature_chronic_default_and_strict(spark):
    rows = [
        ("1", "I219", "429"), ("2", "I219", "430"), ("3", "I219", "469"), ("4", "I219", "470"),
        ("5", "J189", "450"), ("6", "E119", "485"), ("7", "E119", None),
    ]
    d = _deaths(spark, [(n, 2020, "SC", "420540", age, c, "1") for n, c, age in rows])
    assert events.mortality_counts(d).collect()[0]["obitos_dcnt_30_69"] == 5
    assert events.mortality_counts(d, strict_chronic=True).collect()[0]["obitos_dcnt_30_69"] == 2


def test_unassisted_and_dirty_codes(spark):
    rows = [("1", "1"), ("2", "2"), ("3", "9"), ("4", ""), ("5", None), ("6", "2.0"), ("7", " 2")]
    d = _deaths(spark, [(n, 2020, "SC", "420540", "450", "i219", a) for n, a in rows])
    assert events.mortality_counts(d).collect()[0]["obitos_sem_assist"] == 3


def test_counts_keep_repeats_and_drop_null_areas(spark):
    rows = [("1", "4205407"), ("1", "4205407"), ("2", "420540"), ("3", None)]
    d = _deaths(spark, [(n, 2020, "SC", c, "200", "O141", "1") for n, c in rows])
    out = events.mortality_counts(d).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["codmunres"], r["obitos_total"], r["obitos_infantis"], r["obitos_maternos"]) == ("420540", 3, 3, 3)


def test_classify_flags_never_null(spark):
    d = _deaths(spark, [("1", 2020, "SC", "420540", None, None, None)])
    row = events.classify_deaths(d).collect()[0]
    assert [row[c] for c in ("infantil", "materno", "dcnt", "evitavel", "sem_assist", "mal_definido")] == [False] * 6


def test_avoidable_list_membership(spark):
    d = _deaths(spark, [(str(i), 2020, "SC", "420540", "450", c, "1") for i, c in enumerate(["A05X", "A06", "P07", "p069", "O99"])])
    assert events.mortality_counts(d).collect()[0]["obitos_evitaveis"] == 2


def test_births_and_admissions(spark):
    b = registries.births(
        spark.createDataFrame(
            [("1", 2020, "SC", "420540", "2", "1"), ("2", 2020, "SC", "420540", "1", "9"), ("3", 2020, "SC", "420540", None, None)],
            "NUMERODN string, ano int, uf string, CODMUNRES string, PARTO string, CONSULTAS string",
        )
    )
    r = events.birth_counts(b).collect()[0]
    assert (r["nascidos_vivos"], r["partos_cesareos"], r["prenatal_inadequado"]) == (3, 1, 1)
    a = registries.admissions(
        spark.createDataFrame(
            [("1", 2020, 1, "SC", "420540", "E119  ", "3", "10.50"), ("2", 2020, 2, "SC", "420540", "j189", "x", None),
             ("3", 2020, 3, "SC", "420540", None, "2", "1.25")],
            "N_AIH string, ano int, mes int, uf string, MUNIC_RES string, DIAG_PRINC string, QT_DIARIAS string, VAL_TOT string",
        )
    )
    r = events.admission_counts(a).collect()[0]
    assert (r["internacoes_total"], r["internacoes_icsap"], r["internacoes_dm"]) == (3, 2, 1)
    s = events.admission_stay_summary(a).collect()[0]
    assert (s["internacoes"], s["dias"], s["valor"]) == (3, 5, 11.75)


def test_beds_use_the_layout_alias_not_the_row(spark, tmp_path):
    with_sus = spark.createDataFrame(
        [("420540", 2022, 12, "SC", None, "9"), ("420540", 2022, 12, "SC", "NA", "4"), ("420540", 2022, 12, "SC", "3.7", "4")],
        "CODUFMUN string, ano int, mes int, uf string, QT_SUS string, QT_EXIST string",
    )
    only_exist = spark.createDataFrame([("420540", 2022, 12, "SC", "3")], "CODUFMUN string, ano int, mes int, uf string, QT_EXIST string")
    for layout in (with_sus, only_exist):
        layout.write.mode("append").parquet(f"{tmp_path}/bed_records.parquet")
    rows = registries.scan_beds(spark, str(tmp_path))
    assert events.beds_by_area(rows).collect()[0]["leitos_sus"] == 6.0


def test_physicians_rows_and_distinct(spark, tmp_path):
    spark.createDataFrame(
        [("420540", 2022, 12, "SC", "p1", "225125"), ("420540", 2022, 12, "SC", "p1", "225125"),
         ("420540", 2022, 12, "SC", "p2", " 225125"), ("420540", 2022, 12, "SC", "p3", None)],
        "CODUFMUN string, ano int, mes int, uf string, PROF_ID string, CBO string",
    ).write.parquet(f"{tmp_path}/staff_records.parquet")
    staff = registries.scan_professionals(spark, str(tmp_path))
    assert events.physicians_by_area(staff).collect()[0]["medicos"] == 2
    assert events.distinct_physicians_by_area(staff).collect()[0]["medicos_distintos"] == 1


def test_count_plan_has_one_aggregate_exchange(spark):
    d = _deaths(spark, [("1", 2020, "SC", "420540", "450", "I219", "1")])
    plan = events.mortality_counts(d)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
