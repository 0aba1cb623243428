"""Event counts per residence area and year.

Each registry is reduced with one ``groupBy().agg()``: Spark runs it as a
partial aggregate in every scan task and a final aggregate after one shuffle
on ``(codmunres, ano)``, so a very large area costs a few partial rows per
task rather than a hot partition. All predicates are boolean Columns summed
with ``count_if``, fused into that single pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.functions.catalog import AVOIDABLE_DEATH_CODES, LIFE_YEARS_LIMIT
from areahealth.functions.codes import in_list
from areahealth.sources.registries import is_physician

AREA_YEAR = ("codmunres", "ano")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# --- row-level death predicates -------------------------------------------------


def infant_death(age: str = "idade_anos") -> Column:
    """Decoded age 0: codes below 401, including ``000`` and ``400``."""
    return _flag(F.col(age) == 0)


def maternal_death(cid3: str = "cid3") -> Column:
    """Obstetric underlying cause (chapter O); no sex or age test."""
    return _flag(F.col(cid3).startswith("O"))


def premature_chronic_death(age: str = "idade_anos", cid3: str = "cid3", strict: bool = False) -> Column:
    """Chronic non-communicable disease death.

    By default this counts what the index has always counted: circulatory,
    cancer or respiratory causes at ages 30-69, or any diabetes (``E1``)
    death at any age. ``strict`` applies the 30-69 band to every group and
    limits respiratory causes to chronic ones (``J4``).
    """
    a, c = F.col(age), F.col(cid3)
    band = a.between(30, 69)
    if strict:
        return _flag(band & (c.startswith("I") | c.startswith("C") | c.startswith("J4") | c.startswith("E1")))
    return _flag((band & (c.startswith("I") | c.startswith("C") | c.startswith("J"))) | c.startswith("E1"))


def avoidable_death(cid3: str = "cid3", codes: Iterable[str] = AVOIDABLE_DEATH_CODES) -> Column:
    """Cause on the avoidable-death list; no age limit."""
    return _flag(in_list(cid3, codes))


def unassisted_death(assistmed: str = "assistmed") -> Column:
    """Assistance text exactly ``2``, ``9`` or empty; null or ``2.0`` is no match."""
    return _flag(F.col(assistmed).isin("2", "9", ""))


def ill_defined_death(cid3: str = "cid3") -> Column:
    """Ill-defined underlying cause (chapter R)."""
    return _flag(F.col(cid3).startswith("R"))


def years_lost(age: str = "idade_anos", limit: int = LIFE_YEARS_LIMIT) -> Column:
    """Years of life lost before ``limit``; unknown or older ages add 0."""
    a = F.col(age)
    return F.when(a < limit, F.lit(float(limit)) - a).otherwise(F.lit(0.0))


def classify_deaths(deaths: DataFrame) -> DataFrame:
    """Row-level flags of each death; flags are never null."""
    return deaths.select(
        "numerodo",
        "cid3",
        "idade_anos",
        infant_death().alias("infantil"),
        maternal_death().alias("materno"),
        premature_chronic_death().alias("dcnt"),
        avoidable_death().alias("evitavel"),
        unassisted_death().alias("sem_assist"),
        ill_defined_death().alias("mal_definido"),
    )


# --- aggregates -------------------------------------------------------------------


def _by_area_year(df: DataFrame, *aggs: Column) -> DataFrame:
    return df.where(F.col("codmunres").isNotNull()).groupBy(*AREA_YEAR).agg(*aggs)


MORTALITY_MEASURES = (
    "obitos_total",
    "obitos_infantis",
    "obitos_maternos",
    "obitos_dcnt_30_69",
    "obitos_evitaveis",
    "obitos_sem_assist",
    "obitos_mal_definidos",
    "apvp",
)


def mortality_counts(deaths: DataFrame, strict_chronic: bool = False) -> DataFrame:
    """Deaths per residence area and year with the seven measures of the index."""
    return _by_area_year(
        deaths,
        F.count(F.lit(1)).alias("obitos_total"),
        F.count_if(infant_death()).alias("obitos_infantis"),
        F.count_if(maternal_death()).alias("obitos_maternos"),
        F.count_if(premature_chronic_death(strict=strict_chronic)).alias("obitos_dcnt_30_69"),
        F.count_if(avoidable_death()).alias("obitos_evitaveis"),
        F.count_if(unassisted_death()).alias("obitos_sem_assist"),
        F.count_if(ill_defined_death()).alias("obitos_mal_definidos"),
        F.sum(years_lost()).cast("double").alias("apvp"),
    )


def count_by_area_year(df: DataFrame, name: str, predicate: Column | None = None) -> DataFrame:
    """One conditional count per residence area and year (all rows when no predicate)."""
    agg = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
    return _by_area_year(df, agg.alias(name))


def birth_counts(births: DataFrame) -> DataFrame:
    """Live births per residence area and year, with caesarean and inadequate-prenatal births."""
    return _by_area_year(
        births,
        F.count(F.lit(1)).alias("nascidos_vivos"),
        F.count_if("cesarea").alias("partos_cesareos"),
        F.count_if("prenatal_inadequado").alias("prenatal_inadequado"),
    )


def admission_counts(admissions: DataFrame) -> DataFrame:
    """Admissions per residence area and year, with sensitive-condition and diabetes admissions."""
    return _by_area_year(
        admissions,
        F.count(F.lit(1)).alias("internacoes_total"),
        F.count_if("icsap").alias("internacoes_icsap"),
        F.count_if("diabetes").alias("internacoes_dm"),
    )


def admission_stay_summary(admissions: DataFrame) -> DataFrame:
    """Admissions, total days and total value per residence area and year.

    Days are read as integers and values as exact decimals, so the total is
    the same in any summation order; unreadable text adds 0.
    """
    days = F.coalesce(F.col("dias").try_cast("long"), F.lit(0))
    value = F.coalesce(F.col("val_tot").try_cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)"))
    return _by_area_year(
        admissions,
        F.count(F.lit(1)).alias("internacoes"),
        F.sum(days).cast("long").alias("dias"),
        F.round(F.sum(value), 2).cast("double").alias("valor"),
    )


def beds_by_area(beds: DataFrame) -> DataFrame:
    """Public beds per area over the bed rows given (one snapshot)."""
    return beds.groupBy("codmun").agg(F.sum("leitos_sus").cast("double").alias("leitos_sus"))


def physicians_by_area(staff: DataFrame) -> DataFrame:
    """Physician rows per area: a person listed twice counts twice."""
    return staff.where(is_physician()).groupBy("codmun").agg(F.count(F.lit(1)).alias("medicos"))


def physicians_by_staffed_area(staff: DataFrame) -> DataFrame:
    """Physician rows per area that has any staff, 0 where none is a physician."""
    return staff.groupBy("codmun").agg(F.count_if(is_physician()).alias("medicos"))


def distinct_physicians_by_area(staff: DataFrame) -> DataFrame:
    """Distinct physicians per area.

    Spark plans the distinct count as an aggregate on ``(codmun, prof_id)``
    first, so a large area's rows spread over many tasks before the count.
    """
    return (
        staff.where(is_physician() & F.col("prof_id").isNotNull())
        .groupBy("codmun")
        .agg(F.count_distinct("prof_id").alias("medicos_distintos"))
    )


def capacity_history(beds: DataFrame, staff: DataFrame) -> DataFrame:
    """Public beds and physician rows per area and snapshot month that either source has; 0 where one has none."""
    keys = ["codmun", "ano", "mes"]
    none = F.lit(None).cast("boolean")
    rows = beds.select(*keys, "leitos_sus", none.alias("physician")).unionByName(staff.select(*keys, F.lit(0.0).alias("leitos_sus"), is_physician().alias("physician")))
    return rows.groupBy(*keys).agg(F.sum("leitos_sus").alias("leitos_sus"), F.count_if("physician").alias("medicos"))


def event_year(date_text: Column) -> Column:
    """Year of a ``DDMMYYYY`` date text: its last four characters as a number."""
    return F.right(date_text, F.lit(4)).try_cast("int")


def late_registrations(frames: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Registrations filed in a year after the event's year, per source, file year and state.

    ``frames`` maps a source label to ``(events, date column)``. ``n`` counts
    rows with a readable event year, ``atrasados`` those whose event year is
    before the file year and ``nulos`` rows with no readable date.
    """
    out = None
    for label, (df, date_col) in frames.items():
        y = event_year(F.col(date_col))
        part = df.groupBy(F.lit(label).alias("fonte"), "ano", "uf").agg(
            F.count(y).alias("n"),
            F.count_if(y < F.col("ano")).alias("atrasados"),
            F.count_if(y.isNull()).alias("nulos"),
        )
        out = part if out is None else out.unionByName(part)
    return out
