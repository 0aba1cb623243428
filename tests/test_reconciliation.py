"""Every event record is accounted for once."""

from areahealth.plans import jobs


def test_lost_records_are_written_with_their_reason(spark, tmp_path):
    """Made-up records: copies, values that only change places, and each way to be lost."""
    office = "ordem int, D1C string, ano int, V string"
    deaths = [("420540", 2021, "SC", "a", None), ("4205407", 2021, "SC", None, "a"), ("420540", 2021, "SC", "a", None), (None, 2021, "SC", "a", "b"), ("420000", 2021, "SC", "a", "b"), ("350010", 2021, "SC", "a", "b")]
    tables = {
        "population_estimates": ([(1, "4205407", 2021, "100")], office),
        "census_counts": ([], office),
        "death_records": (deaths, "CODMUNRES string, ano int, uf string, x string, y string"),
        "birth_records": ([], "CODMUNRES string, ano int, uf string"),
        "admission_records": ([("420540", 2021, "PR")], "MUNIC_RES string, ano int, uf string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted(tuple(r) for r in jobs.event_reconciliation(spark, str(tmp_path), str(tmp_path / "out")).collect())
    assert got == [("internacao", 2021, "PR", 1, 1, 0, 0, 0, 0), ("obito", 2021, "SC", 6, 3, 1, 1, 1, 1)]
    lost = spark.read.parquet(*map(str, (tmp_path / "out").glob("*/death_records"))).collect()
    assert sorted((r.classe, r.ano) for r in lost) == [("municipio_ignorado", 2021), ("sem_codigo", 2021), ("sem_populacao", 2021)]
