from areahealth.sources import population

POP_SCHEMA = "ano int, ordem int, V string, D1C string"


def test_valid_population_parses_office_text(spark):
    rows = [(2020, 0, "Valor", "Município (Código)"), (2020, 1, "12.7", "4205407"), (2020, 2, "-", "4205408"),
            (2020, 3, "...", "4205409"), (2020, 4, "X", "4205400"), (2020, 5, "0", "4205401"), (2020, 6, "abc", "4205402"),
            (2020, 7, "500", "42054")]
    out = population.valid_population(spark.createDataFrame(rows, POP_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [("420540", 2020, 12)]


def test_census_keeps_first_valid_row(spark):
    rows = [(2022, 0, "Valor", "x"), (2022, 1, "-", "4205407"), (2022, 2, "900", "4205407"), (2022, 3, "800", "4205407")]
    out = population.dedupe_census(spark.createDataFrame(rows, POP_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [("420540", 2022, 900)]


def test_missing_years_borrow_the_nearer_anchor(spark):
    tables = spark.createDataFrame(
        [("420540", 2018, 10), ("420540", 2021, 21), ("420540", 2022, 22), ("420541", 2021, 5)],
        "codmun string, ano int, populacao bigint",
    )
    out = population.population_for_years(tables, [2018, 2019, 2024]).collect()
    got = sorted(tuple(r) for r in out)
    assert got == [("420540", 2018, 10), ("420540", 2019, 21), ("420540", 2024, 22), ("420541", 2019, 5)]


def test_fallback_spine(spark):
    areas = spark.createDataFrame([(4205407,), (4205407,), (1100015,)], "id long")
    out = population.fallback_spine(areas, [2020, 2021]).collect()
    assert sorted((r[0], r[1]) for r in out) == [("110001", 2020), ("110001", 2021), ("420540", 2020), ("420540", 2021)]
    assert all(r[2] is None for r in out)
