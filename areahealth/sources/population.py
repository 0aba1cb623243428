"""Population tables and the area-year spine.

The statistics office answers a table request with rows whose first element
(``ordem`` 0) holds column titles, and whose values are text: ``-``, ``...``
and ``X`` mark suppressed cells and some counts carry a trailing ``.0``. The
spine built here decides which area-year rows the index has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areahealth.functions.codes import area_code, truncated_long

ESTIMATE_LAST_YEAR = 2021
CENSUS_YEAR = 2022
DEFAULT_YEARS = tuple(range(2016, 2023))


def valid_population(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """``(codmun, ano, populacao)`` from office rows, dropping headers and invalid rows.

    The value is read as a decimal truncated toward zero; suppressed or
    unreadable text counts as 0 and such rows are dropped, as are codes that
    are not six characters long after cutting.
    """
    df = raw.where(F.col("ordem") != 0).select(
        area_code("D1C").alias("codmun"),
        F.col("ano").cast("int").alias("ano"),
        F.coalesce(truncated_long("V"), F.lit(0)).cast("long").alias("populacao"),
        F.col("ordem").cast("long").alias("ordem"),
    )
    df = df.where((F.length("codmun") == 6) & (F.col("populacao") > 0))
    return df if keep_order else df.drop("ordem")


def first_by_order(valid: DataFrame, keys: Iterable[str] = ("codmun", "ano")) -> DataFrame:
    """One row per key: the valid row that came first in the response.

    ``min_by`` is an ordinary aggregate, so repeated areas are resolved with a
    partial aggregate per task instead of a window over a sorted partition.
    """
    keys = list(keys)
    return valid.groupBy(*keys).agg(F.min_by("populacao", "ordem").alias("populacao"))


def dedupe_census(raw: DataFrame, year: int = CENSUS_YEAR) -> DataFrame:
    """One census row per area (its first valid row), labelled with the census year."""
    valid = valid_population(raw, keep_order=True).withColumn("ano", F.lit(year))
    return first_by_order(valid).select("codmun", "ano", "populacao")


def year_tables(estimates: DataFrame, census: DataFrame) -> DataFrame:
    """All yearly population tables as one ``(codmun, ano, populacao)`` frame.

    The census supplies its year and the estimates all others.
    """
    est = first_by_order(
        valid_population(estimates, keep_order=True).where(F.col("ano") != CENSUS_YEAR)
    ).select("codmun", "ano", "populacao")
    return est.unionByName(dedupe_census(census))


def _anchor_order(year: int) -> list[int]:
    """Anchor tables for a year without its own table, nearer first, ties to the estimate."""
    a, b = ESTIMATE_LAST_YEAR, CENSUS_YEAR
    return [a, b] if abs(year - a) <= abs(year - b) else [b, a]


def tables_for_years(tables: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """``(ano, fonte)``: the year of the population table that each requested year uses.

    The choice is per year, not per area: a year with any rows uses its own
    table, otherwise every row of the nearer of the 2021 and 2022 tables is
    relabelled with the requested year. The candidate list is a literal of a
    few rows per requested year; it is matched against the distinct years
    present, so nothing is collected to the driver.
    """
    spark = tables.sparkSession
    years = [int(y) for y in years]
    candidates = spark.createDataFrame(
        [(y, src, rank) for y in years for rank, src in enumerate([y] + _anchor_order(y))],
        "ano int, fonte int, prioridade int",
    )
    present = tables.select(F.col("ano").alias("fonte")).distinct()
    return (
        candidates.join(present, "fonte", "left_semi")
        .groupBy("ano")
        .agg(F.min_by("fonte", "prioridade").alias("fonte"))
    )


def population_for_years(tables: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Population for requested years, from the tables that ``tables_for_years`` chooses."""
    chosen = tables_for_years(tables, years)
    return (
        tables.withColumnRenamed("ano", "fonte")
        .join(F.broadcast(chosen), "fonte")
        .select("codmun", "ano", "populacao")
    )


def population_spine(estimates: DataFrame, census: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """The area-year spine: one row per area and requested year with a valid population."""
    return population_for_years(year_tables(estimates, census), years)


def fallback_spine(areas: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Every known area for every requested year with a null population.

    Used when no population table is usable. Years are a literal array
    exploded per area, so the result is built without a join.
    """
    codes = areas.select(area_code(F.col("id").cast("string")).alias("codmun")).where(F.col("codmun").isNotNull()).distinct()
    return codes.select(
        "codmun",
        F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("ano"),
        F.lit(None).cast("long").alias("populacao"),
    )


def present_years(tables: DataFrame) -> tuple[int, ...]:
    """The years that have a population table, in order."""
    return tuple(sorted(r["ano"] for r in tables.select("ano").distinct().collect()))


def read_spine(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    from areahealth.sources import landing

    return population_spine(
        landing.read_source(spark, root, landing.POPULATION),
        landing.read_source(spark, root, landing.CENSUS),
        years,
    )
