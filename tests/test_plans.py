"""Physical plans of the jobs: no row-at-a-time Python, and no window without a partition over events or the panel."""

import pytest
from areahealth.plans import jobs

ROW_PYTHON = ("BatchEvalPython", "ArrowEvalPython")

EVENT_AND_PANEL_JOBS = [
    "mortality_counts",
    "classify_deaths",
    "birth_counts",
    "admission_counts",
    "admission_stay_summary",
    "beds_by_area",
    "physicians_by_area",
    "distinct_physicians_by_area",
    "capacity_snapshot",
    "late_registrations",
    "valid_population",
    "dedupe_census",
    "population_spine",
    "population_proxy_year",
    "join_spine",
    "infant_mortality_rate",
    "capacity_density",
    "indicator_panel_build",
    "smooth_indicators",
    "state_bounds",
    "rule_typology",
]


def _first_argument(text: str) -> str:
    """The first top-level argument of a call whose opening bracket was just passed."""
    depth = 0
    for i, ch in enumerate(text):
        if ch in "([":
            depth += 1
        elif ch in ")]":
            if depth == 0:
                return text[:i]
            depth -= 1
        elif ch == "," and depth == 0:
            return text[:i]
    return text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specifications without partition columns.

    A specification prints its partition columns first, then its ordered
    columns (with ASC or DESC), then its frame; without partition columns it
    starts with an ordered column or the frame.
    """
    out = []
    marker = "windowspecdefinition("
    for line in plan.splitlines():
        pos = line.find(marker)
        while pos >= 0:
            first = _first_argument(line[pos + len(marker) :]).strip()
            if first.startswith("specifiedwindowframe") or " ASC NULLS" in first or " DESC NULLS" in first:
                out.append(line.strip()[:160])
            pos = line.find(marker, pos + 1)
    return out


@pytest.fixture(scope="module")
def static_plans(spark):
    """Adaptive execution off, so the whole physical plan is known before running."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


def test_window_check_detects_both_forms(spark, static_plans):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    one = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    per = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert len(unpartitioned_windows(plan_text(one))) == 1
    assert unpartitioned_windows(plan_text(per)) == []


@pytest.mark.parametrize("name", EVENT_AND_PANEL_JOBS)
def test_job_plan_stays_in_the_jvm_and_partitioned(spark, static_plans, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not [p for p in ROW_PYTHON if p in plan], name
    assert unpartitioned_windows(plan) == [], name
