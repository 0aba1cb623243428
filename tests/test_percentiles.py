"""Exact percentiles by narrowing bounds, against NumPy."""

import random

import numpy as np
import pytest

from areahealth.operators import scaling


@pytest.mark.parametrize("most_values", [7, 100_000])
def test_percentiles_equal_numpy(spark, most_values):
    """Made-up groups: wide and narrow values, ties, one value, none, and a null group."""
    r = random.Random(4)
    groups = {
        2016: [r.gauss(0, 1) for _ in range(2000)],
        2017: [round(r.random(), 1) for _ in range(500)] + [None] * 9,
        2018: [10 ** r.uniform(-9, 9) for _ in range(300)],
        2019: [4.25] * 50,
        2020: [-1.0],
        2021: [None, None],
        None: [3.0, 1.0, 2.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "ano int, v double").repartition(3)
    shares = [0.0, 0.01, 0.5, 0.99, 1.0]
    got = {row[0]: list(row[1:]) for row in scaling.exact_percentiles(table, "v", shares, most_values=most_values).collect()}
    assert got.keys() == groups.keys() - {2021}
    for group, values in got.items():
        want = np.quantile([v for v in groups[group] if v is not None], shares)
        assert values == pytest.approx(want, rel=1e-12)


def test_scores_are_rescaled_by_year(spark):
    """Made-up scores: equal ones stay as they are, but for the bounds 0 and 100."""
    rows = [*((2020, float(i)) for i in range(101)), (2020, None), (2021, 0.5), (2021, 0.5), (2022, 300.0)]
    got = scaling.rescale_score(spark.createDataFrame(rows, "ano int, s double"), "s", "score").collect()
    for row in got:
        want = {2021: 0.5, 2022: 100.0}.get(row.ano, None if row.s is None else min(max((row.s - 1) / 98 * 100, 0), 100))
        assert row.score == pytest.approx(want)
    assert len(got) == len(rows)
