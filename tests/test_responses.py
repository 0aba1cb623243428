"""Sources that arrive as JSON responses give the same rows as their Parquet form."""

import json
import os

import pyarrow.parquet as pq
import pytest

from areahealth.plans import jobs
from areahealth.sources import geography, landing


def _write(folder, document):
    os.makedirs(folder)
    with open(os.path.join(folder, "response.json"), "w", encoding="utf-8") as file:
        json.dump(document, file, ensure_ascii=False, indent=1)


@pytest.fixture(scope="module")
def as_json(sf0001, tmp_path_factory):
    """The tables of the smallest data folder, written in the office's own form."""
    root = str(tmp_path_factory.mktemp("responses"))
    rows = {name: pq.read_table(landing.source_path(sf0001, name)).to_pylist() for name in landing.JSON_READERS}
    for name in (landing.POPULATION, landing.CENSUS):
        for year in {r["ano"] for r in rows[name]}:
            own = sorted((r for r in rows[name] if r["ano"] == year), key=lambda r: r["ordem"])
            _write(f"{root}/{name}.json/ano={year}", [{k: v for k, v in r.items() if k not in ("ano", "ordem")} for r in own])
    _write(f"{root}/{landing.LOCALITIES}.json", rows[landing.LOCALITIES])
    for state in {r["uf"] for r in rows[landing.BOUNDARIES]}:
        features = [
            {"type": "Feature", "properties": {"codarea": r["codarea"], "CD_MUN": r["CD_MUN"]},
             "geometry": r["geometry_type"] and {"type": r["geometry_type"], "coordinates": json.loads(r["coordinates"] or "null")}}
            for r in rows[landing.BOUNDARIES] if r["uf"] == state
        ]
        _write(f"{root}/{landing.BOUNDARIES}.json/uf={state}", {"type": "FeatureCollection", "features": features})
    return root


def _features(spark, root):
    return geography.boundary_features(landing.read_source(spark, root, landing.BOUNDARIES))


@pytest.mark.parametrize("job", [jobs.valid_population, jobs.dedupe_census, jobs.population_spine, jobs.locality_dimension, _features, jobs.state_bounds])
def test_json_equals_parquet(spark, sf0001, as_json, job):
    got, want = (sorted(map(str, job(spark, root).collect())) for root in (as_json, sf0001))
    assert got == want and want


def test_absent_in_either_form(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing.read_source(spark, str(tmp_path), landing.CENSUS)
