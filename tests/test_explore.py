import numpy as np
import pytest

from areahealth.operators import explore

SCORE_SCHEMA = "codmun string, ano int, s double, uf string, regiao string, cluster string"


def test_score_trend(spark):
    rows = [("a", 2020, 40.0), ("a", 2022, 40.5), ("b", 2021, 40.0), ("b", 2022, 39.0), ("c", 2022, 50.0), ("d", 2021, None), ("d", 2022, 3.0)]
    df = spark.createDataFrame(rows, "codmun string, ano int, s double")
    got = {r["codmun"]: (r["delta"], r["direcao"], r["classe"]) for r in explore.score_trend(df, "s").collect()}
    assert got == {"a": (0.5, "up", "neutral"), "b": (-1.0, "down", "down")}


def test_series_rollup_counts_null_scores(spark):
    rows = [("a", 2020, 10.0, "SC", "Sul", "1"), ("b", 2020, None, "SC", "Sul", "1"), ("c", 2020, 30.0, None, "Sul", "1")]
    out = explore.series_rollup(spark.createDataFrame(rows, SCORE_SCHEMA), "s").collect()
    got = {(r["nivel"], r["grupo"]): (r["media_indice"], r["n_municipios"]) for r in out}
    assert got == {("nacional", None): (20.0, 3), ("uf", "SC"): (10.0, 2), ("regiao", "Sul"): (20.0, 3)}


def test_benchmark_medians(spark):
    rows = [("a", 2020, 1.0, "SC", "Sul", "1"), ("b", 2020, 2.0, "SC", "Sul", "1"), ("c", 2020, 3.0, "SC", "Sul", "1"),
            ("d", 2020, 4.0, "SC", "Sul", "2"), ("e", 2020, None, "SC", "Sul", "3")]
    got = {r["codmun"]: (r["mediana_nacional"], r["mediana_cluster"]) for r in explore.benchmark_medians(spark.createDataFrame(rows, SCORE_SCHEMA), "s").collect()}
    assert got["a"] == (2.5, 2.0) and got["d"] == (2.5, 4.0) and got["e"] == (2.5, 50.0)


def _brute_peers(rows, k=6):
    out = {}
    for code, s, cl in rows:
        cands = sorted((abs(s - s2), c2) for c2, s2, cl2 in rows if cl2 == cl and c2 != code)
        out[code] = [(c2, d) for d, c2 in cands[:k]]
    return out


def test_similar_areas_equals_brute_force_on_heavy_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(f"{i:06d}", float(rng.integers(0, 6)) * 2.5, str(rng.integers(0, 3))) for i in range(300)]
    df = spark.createDataFrame([(c, 2020, s, "SC", "Sul", cl) for c, s, cl in rows], SCORE_SCHEMA)
    got = {}
    for r in explore.similar_areas(df, "s").orderBy("codmun", "rank").collect():
        got.setdefault(r["codmun"], []).append((r["par"], r["diferenca"]))
    assert got == _brute_peers(rows)


def test_top_vulnerable_scopes(spark):
    rows = [(f"a{i:02d}", 2020, float(i % 7), "SC" if i % 2 else "PR", "Sul", "1") for i in range(30)]
    rows.append(("zz", 2020, 99.0, None, "Sul", "1"))
    out = explore.top_vulnerable(spark.createDataFrame(rows, SCORE_SCHEMA), "s").collect()
    national = sorted((r["rank"], r["codmun"]) for r in out if r["escopo"] is None)
    assert len(national) == 10 and national[0] == (1, "zz")
    assert sum(1 for r in out if r["escopo"] == "SC") == 10
    expected = sorted(((-s, c) for c, _, s, uf, _, _ in rows if s is not None))[:10]
    assert [c for _, c in national] == [c for _, c in expected]


def test_indicator_details_labels_and_formats(spark):
    rows = [
        ("a", 2022, 1, "tmi", 12.3456, 10.0),
        ("a", 2022, 5, "proporcao_obitos_evitaveis", 0.25, 0.25),
        ("a", 2022, 8, "leitos_sus_inv", None, None),
        ("a", 2022, 12, "taxa_cesareas_sus", 1.5, None),
        ("a", 2022, 99, "novo_indicador", 0.004, 0.004),
    ]
    long = spark.createDataFrame(rows, "codmun string, ano int, ordem int, indicador string, valor double, valor_suavizado double")
    got = {r["indicador"]: r for r in explore.indicator_details(long).collect()}
    assert got["tmi"]["nome_indicador"] == "Taxa de Mortalidade Infantil (‰)"
    assert got["tmi"]["subindice"] == "Desfechos"
    assert (got["tmi"]["valor_texto"], got["tmi"]["suavizado_texto"]) == ("12.35", "10.00")
    assert got["tmi"]["percentil"] == 99
    assert (got["proporcao_obitos_evitaveis"]["valor_texto"], got["proporcao_obitos_evitaveis"]["percentil"]) == ("25.0%", 25)
    assert (got["leitos_sus_inv"]["valor_texto"], got["leitos_sus_inv"]["suavizado_texto"], got["leitos_sus_inv"]["percentil"]) == ("N/D", "—", None)
    assert got["leitos_sus_inv"]["subindice"] == "Acesso"
    assert (got["taxa_cesareas_sus"]["valor_texto"], got["taxa_cesareas_sus"]["suavizado_texto"]) == ("150.0%", "—")
    assert (got["novo_indicador"]["nome_indicador"], got["novo_indicador"]["subindice"]) == ("novo_indicador", "")
    assert got["novo_indicador"]["percentil"] == 1
