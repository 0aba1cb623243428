import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from areahealth.operators import explore
from areahealth.plans import jobs
from areahealth.sinks import documents, published
from areahealth.sources import geography, landing


def _landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    beds = os.path.join(root, "bed_records.parquet")
    spark.createDataFrame(
        [("420540", 2022, 12, "SC", None, "9"), ("420540", 2022, 12, "SC", "2", "9")],
        "CODUFMUN string, ano int, mes int, uf string, QT_SUS string, QT_EXIST string",
    ).coalesce(1).write.parquet(os.path.join(beds, "layout=a"))
    spark.createDataFrame([("420540", 2022, 12, "SC", "3")], "MUNCODIG string, ano int, mes int, uf string, QT_EXIST string").coalesce(
        1
    ).write.parquet(os.path.join(beds, "layout=b"))
    # A deliberately corrupted file, made up for the test.
    with open(os.path.join(beds, "layout=b", "broken.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    return root


def test_unreadable_files_are_listed(spark):
    root = _landing(spark)
    bad = landing.unreadable_files(spark, root, landing.BEDS).collect()
    assert len(bad) == 1 and bad[0]["path"].endswith("broken.parquet")


@pytest.mark.parametrize("older_first", [True, False])
def test_each_file_uses_its_own_column_names(spark, tmp_path, older_first):
    """The rows are made up for the test; null public beds count 0 where the file has that column."""
    keys = "ano int, mes int, uf string"
    beds = [
        ([(2022, 12, "SC", "420540", "3")], f"{keys}, MUNCODIG string, QT_EXIST string"),
        ([(2022, 12, "SC", "420540", None, "9"), (2022, 12, "SC", "420540", "2", "9")], f"{keys}, CODUFMUN string, QT_SUS string, QT_EXIST string"),
    ]
    staff = [
        ([(2022, 12, "SC", "420540", "225125")], f"{keys}, MUNCODIG string, CO_CBO string"),
        ([(2022, 12, "SC", "420540", "225125"), (2022, 12, "SC", "420550", "322205")], f"{keys}, CODUFMUN string, CBO string"),
    ]
    for source, layouts in ((landing.BEDS, beds), (landing.STAFF, staff)):
        for i, (rows, schema) in enumerate(layouts if older_first else layouts[::-1]):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{source}.parquet" / f"part={i}"))
    got = {r["codmun"]: (r["leitos_sus"], r["medicos"]) for r in jobs.capacity_snapshot(spark, str(tmp_path)).collect()}
    assert got == {"420540": (5.0, 2), "420550": (0.0, 0)}


@pytest.mark.parametrize("beside", ["both bed columns", "public beds only", "accents"])
def test_unusable_facility_files_are_skipped(spark, tmp_path, beside):
    """Made-up rows: one file lacks a bed column, one an area column, and one is no Parquet file."""
    root = tmp_path / ("situação é" if beside == "accents" else "landing")
    keys = "ano int, mes int, uf string"
    good = {"both bed columns": ("QT_EXIST string, QT_SUS string", ("9", "4"))}.get(beside, ("QT_SUS string", ("4",)))
    files = [
        ([(2022, 12, "SC", "420540", *good[1])], f"{keys}, CODUFMUN string, {good[0]}"),
        ([(2022, 12, "SC", "420550")], f"{keys}, CODUFMUN string"),
        ([(2022, 12, "SC", "7")], f"{keys}, QT_SUS string"),
    ]
    for i, (rows, schema) in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / "bed_records.parquet" / f"part={i}"))
    (root / "bed_records.parquet" / "part=0" / "broken.parquet").write_bytes(b"not a parquet file")
    spark.createDataFrame([(2022, 12, "SC", "420540", "225125")], f"{keys}, co_municio string, CBO string").write.parquet(str(root / "staff_records.parquet"))
    assert [tuple(r) for r in jobs.beds_by_area(spark, str(root)).collect()] == [("420540", 4.0)]
    history = jobs.ingest_facility_files(spark, str(root), str(tmp_path / "out"))
    assert [tuple(r) for r in history.collect()] == [("420540", 2022, 12, 4.0, 1)]
    skipped = spark.read.parquet(*map(str, (tmp_path / "out").glob("*/skipped"))).collect()
    reasons = {r["path"].split("part=")[1][:1]: r["error"] for r in skipped}
    assert len(skipped) == 3 and reasons["1"] == "no column QT_SUS or QT_EXIST" and reasons["2"].startswith("no column CODUFMUN")


def test_ingest_lists_damaged_files_and_keeps_all_others(spark, tmp_path):
    """The births are made up, and one file's data pages are overwritten on purpose."""
    folder = tmp_path / "birth_records.parquet"
    rows = spark.range(4000).selectExpr("sha2(string(id), 256) NUMERODN", "'420540' CODMUNRES", "2022 ano", "'SC' uf", "'2' PARTO")
    rows.repartition(4).write.parquet(str(folder))
    files = sorted(folder.glob("*.parquet"))
    kept = sum(pq.read_metadata(f).num_rows for f in files[1:])
    content = bytearray(files[0].read_bytes())
    content[4:20000] = b"\xff" * (20000 - 4)
    files[0].write_bytes(content)
    (folder / f".{files[0].name}.crc").unlink()
    first = jobs.ingest_birth_records(spark, str(tmp_path), str(tmp_path / "out"))
    second = jobs.ingest_birth_records(spark, str(tmp_path), str(tmp_path / "out"))
    assert first.count() == second.count() == kept
    listed = spark.read.parquet(*map(str, (tmp_path / "out").glob("*/unreadable"))).collect()
    assert {r["path"].rsplit("/", 1)[1] for r in listed} == {files[0].name}


def test_localities_and_search(spark):
    schema = "id long, nome string, microrregiao struct<mesorregiao: struct<UF: struct<sigla: string>>>"
    rows = [(4205407, "Florianópolis", {"mesorregiao": {"UF": {"sigla": "SC"}}}), (3550308, "São Paulo", None), (9900001, "Nowhere", None)]
    dim = geography.locality_dimension(spark.createDataFrame(rows, schema))
    got = {r["codmun"]: (r["uf"], r["regiao"]) for r in dim.collect()}
    assert got == {"420540": ("SC", "Sul"), "355030": ("SP", "Sudeste"), "990000": ("??", "Desconhecida")}
    assert [r["codmun"] for r in geography.search_areas(dim, "são").collect()] == ["355030"]
    assert geography.search_areas(dim, "sao").count() == 0
    assert geography.search_areas(dim, " s ").count() == 0


def test_boundaries_round_and_lift(spark):
    rows = [
        ("4205407", None, "SC", "Polygon", "[[[-48.123456,-27.123451],[-48.2,-27.2],[-48.123456,-27.123451]]]"),
        (None, "4205408", "SC", "MultiPolygon", "[[[[-1.000050,2.0],[3.0,4.0],[-1.000050,2.0]]]]"),
        ("", "4205409", "SC", None, None),
    ]
    raw = spark.createDataFrame(rows, "codarea string, CD_MUN string, uf string, geometry_type string, coordinates string")
    feats = geography.boundary_features(raw).collect()
    assert [f["codmun"] for f in feats] == ["420540", "420540", "420540"]
    assert feats[0]["coordinates"][0][0][0] == [-48.1235, -27.1235]
    assert feats[1]["coordinates"][0][0][0] == [-1.0001, 2.0]
    assert feats[2]["coordinates"] is None
    box = geography.state_bounds(geography.parsed_features(raw)).collect()[0]
    assert (box["min_lon"], box["max_lon"], box["min_lat"], box["max_lat"]) == (-48.2, 3.0, -27.2, 4.0)
    out = tempfile.mkdtemp(prefix="geo-")
    documents.write_geojson_lines(geography.boundary_features(raw), os.path.join(out, "f"), ["codmun", "uf"])
    lines = [json.loads(x) for p in sorted(os.listdir(os.path.join(out, "f"))) if p.startswith("part") for x in open(os.path.join(out, "f", p))]
    assert {ln["geometry"]["type"] if ln["geometry"] else None for ln in lines} == {"Polygon", "MultiPolygon", None}


def test_boundaries_written_per_state(spark):
    rows = [
        ("4205407", None, "SC", "Polygon", "[[[-48.1,-27.1],[-48.2,-27.2],[-48.1,-27.1]]]"),
        ("3550308", None, "SP", "Polygon", "[[[-46.6,-23.5],[-46.7,-23.6],[-46.6,-23.5]]]"),
        ("3550309", None, "SP", None, None),
    ]
    raw = spark.createDataFrame(rows, "codarea string, CD_MUN string, uf string, geometry_type string, coordinates string")
    out = os.path.join(tempfile.mkdtemp(prefix="geo-"), "b")
    documents.write_geojson_lines(geography.boundary_features(raw), out, ["codmun", "uf"], partition_by=["uf"])
    assert sorted(p for p in os.listdir(out) if p.startswith("uf=")) == ["uf=SC", "uf=SP"]
    back = spark.read.text(out).collect()
    by_state = {}
    for r in back:
        feature = json.loads(r["value"])
        assert feature["properties"]["uf"] == r["uf"]
        by_state.setdefault(r["uf"], []).append(feature["properties"]["codmun"])
    assert {k: sorted(v) for k, v in by_state.items()} == {"SC": ["420540"], "SP": ["355030", "355030"]}


def test_snapshot_round_trip(spark):
    rows = [("420540", 2021, 40.0, "SC", "Sul"), ("420540", 2022, 41.0, "SC", "Sul"), ("110001", 2022, None, "RO", "Norte")]
    scored = spark.createDataFrame(rows, "codmun string, ano int, icvs double, uf string, regiao string")
    names = spark.createDataFrame([("420540", "Florianópolis")], "codmun string, nome string")
    out = tempfile.mkdtemp(prefix="pub-")
    doc = documents.snapshot_document(scored, names, ["icvs"])
    back = documents.write_document(doc, os.path.join(out, "snap")).collect()[0]
    assert back["ano"] == 2022 and back["anos"] == [2021, 2022]
    assert back["municipios"]["110001"]["nome"] == "Município 110001"
    rows = published.snapshot_rows(spark, os.path.join(out, "snap"), "struct<nome:string,icvs:double>").collect()
    assert sorted((r["codmun"], r["icvs"]) for r in rows) == [("110001", None), ("420540", 41.0)]
    series = documents.series_document(explore.series_rollup(scored, "icvs")).collect()[0]
    assert [p["ano"] for p in series["nacional"]] == [2021, 2022]
    assert sorted(series["por_uf"]) == ["RO", "SC"]


def test_files_of_other_layouts_and_later_files_count(spark, tmp_path):
    """The records are made up for the test: the older file lacks a column, another lands later."""
    path = str(tmp_path / "death_records.parquet")
    spark.createDataFrame([("1",)], "NUMERODO string").write.parquet(path)
    assert landing.read_source(spark, str(tmp_path), landing.DEATHS).count() == 1
    spark.createDataFrame([("2", "2")], "NUMERODO string, ASSISTMED string").write.mode("append").parquet(path)
    rows = landing.read_source(spark, str(tmp_path), landing.DEATHS).select("NUMERODO", "ASSISTMED").collect()
    assert sorted(map(tuple, rows)) == [("1", None), ("2", "2")]
