"""The end-to-end refresh on the smallest tables: invariants of the scored panel and its documents."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from areahealth.plans import refresh
from areahealth.sinks import published
from areahealth.sources import population


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return refresh.refresh(spark, sf0001)


@pytest.fixture(scope="module")
def rows(scored):
    cols = ["codmun", "ano", "sub_desfechos", "sub_acesso", "sub_qualidade", "icvs", "icvs_quintil", "cluster"]
    return pd.DataFrame([r.asDict() for r in scored.select(*cols).collect()])


def test_one_row_per_spine_row(spark, sf0001, rows):
    spine = {(r["codmun"], r["ano"]) for r in population.read_spine(spark, sf0001).select("codmun", "ano").collect()}
    keys = list(zip(rows["codmun"], rows["ano"]))
    assert len(keys) == len(set(keys))
    assert set(keys) == spine


def test_scores_are_rounded_and_bounded(rows):
    for c in ["sub_desfechos", "sub_acesso", "sub_qualidade", "icvs"]:
        v = rows[c].dropna().to_numpy(dtype=float)
        assert ((v >= 0) & (v <= 100)).all(), c
        assert np.allclose(v * 100, np.rint(v * 100), atol=1e-6), c
    both = rows.dropna(subset=["icvs", "sub_desfechos", "sub_acesso", "sub_qualidade"])
    combined = np.clip(0.40 * both["sub_desfechos"] + 0.35 * both["sub_acesso"] + 0.25 * both["sub_qualidade"], 0, 100)
    # Sub-indices are rounded after the composite is formed, so the two differ by rounding only.
    assert (np.abs(combined - both["icvs"]) <= 0.011).all()


def test_quintiles_follow_average_rank(rows):
    for _, year in rows.groupby("ano"):
        s = year["icvs"]
        n = int(s.notna().sum())
        ranks = s.rank(method="average")
        for score, rank, q in zip(s, ranks, year["icvs_quintil"]):
            if n < 5 or pd.isna(score):
                assert q == 3
            else:
                assert q == next(k for k in (1, 2, 3, 4, 5) if rank / n <= k / 5 + 1e-12)


def test_clusters_only_in_latest_year_and_ordered(rows):
    latest = rows["ano"].max()
    assert rows.loc[rows["ano"] < latest, "cluster"].isna().all()
    last = rows[rows["ano"] == latest]
    labels = last["cluster"].dropna().astype(int)
    assert len(labels) == len(last)
    assert labels.min() == 0 and labels.max() < 6
    means = last.groupby("cluster")["icvs"].mean().sort_index()
    assert list(means.index) == sorted(means.index)
    assert (np.diff(means.to_numpy()) >= -1e-9).all()


def test_published_snapshot_reads_back(spark, scored, rows):
    out = tempfile.mkdtemp(prefix="refresh-pub-")
    paths = refresh.publish(scored, out)
    snap = published.snapshot_rows(spark, paths["snapshot"]).collect()
    latest = rows[rows["ano"] == rows["ano"].max()]
    assert {r["codmun"] for r in snap} == set(latest["codmun"])
    assert {r["ano"] for r in snap} == {int(rows["ano"].max())}
    by_code = latest.set_index("codmun")["icvs"]
    for r in snap:
        want = by_code[r["codmun"]]
        assert (r["icvs"] is None and pd.isna(want)) or r["icvs"] == pytest.approx(float(want))
    profiles = published.profile_rows(spark, paths["profiles"])
    assert profiles.count() == len(latest)
    assert os.path.isdir(paths["series"])


def test_absent_sources_and_later_years(spark, sf0001, tmp_path):
    """Without beds and census the panel still builds; a made-up table for 2023 adds that year."""
    for name in ("population_estimates", "localities", "birth_records", "death_records", "admission_records", "staff_records"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    options = refresh.RefreshOptions()
    rows = refresh.build_panel(spark, str(tmp_path), options).select("ano", "leitos_sus", "populacao").collect()
    assert max(r["ano"] for r in rows) == 2021 and all(r["leitos_sus"] is None for r in rows)

    os.remove(tmp_path / "population_estimates.parquet")
    assert all(r["populacao"] is None for r in refresh.build_panel(spark, str(tmp_path), options).select("populacao").collect())

    estimates = spark.read.parquet(os.path.join(sf0001, "population_estimates.parquet"))
    last = estimates.where("ano = 2021")
    estimates.union(last.withColumn("ano", F.lit(2023).cast(last.schema["ano"].dataType))).write.parquet(str(tmp_path / "population_estimates.parquet"))
    years = {r["ano"] for r in refresh.build_panel(spark, str(tmp_path), options).select("ano").distinct().collect()}
    assert years == {2016, 2017, 2018, 2019, 2020, 2021, 2023}


def test_events_after_the_last_population_table(spark, tmp_path, caplog):
    """Made-up records: the last table is the census of 2022, and a birth is of 2023."""
    office = "ordem int, D1C string, ano int, V string"
    tables = {
        "population_estimates": ([(1, "4205407", 2021, "100")], office),
        "census_counts": ([(1, "4205407", 2022, "200")], office),
        "birth_records": ([("4205407", 2021, "SC", "2", "4"), ("4205407", 2023, "SC", "2", "1")], "CODMUNRES string, ano int, uf string, PARTO string, CONSULTAS string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r.ano for r in refresh.build_panel(spark, str(tmp_path), refresh.RefreshOptions()).collect()} == {2021, 2022}
    assert "events of [2023] are left out" in caplog.text
    panel = refresh.build_panel(spark, str(tmp_path), refresh.RefreshOptions(borrow_population=True))
    assert {(r.ano, r.populacao, r.prenatal_inadequado) for r in panel.collect()} == {(2021, 100, 0.0), (2022, 200, None), (2023, 200, 1.0)}
