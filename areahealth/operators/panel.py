"""The area-year indicator panel.

The population spine is the left side of every join, so it decides which
rows exist: events coded to an area or year outside it are not reported.
Event counts are aggregated before they are joined, so every join is between
tables the size of the spine (areas times years), never between raw events.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.functions.catalog import ADULT_POPULATION_SHARE, INDICATOR_NAMES
from areahealth.functions.codes import safe_rate
from areahealth.operators.events import MORTALITY_MEASURES

BIRTH_MEASURES = ("nascidos_vivos", "partos_cesareos", "prenatal_inadequado")
ADMISSION_MEASURES = ("internacoes_total", "internacoes_icsap", "internacoes_dm")
COUNT_COLUMNS = MORTALITY_MEASURES + BIRTH_MEASURES + ADMISSION_MEASURES
PLACEHOLDER_INDICATORS = ("cobertura_esf_inv", "cobertura_acs_inv", "distancia_hospital")


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set count columns to 0 where null, adding absent ones as 0."""
    present = set(df.columns)
    fills = {}
    for c in columns:
        fills[c] = F.coalesce(F.col(c), F.lit(0)) if c in present else F.lit(0).cast("long")
    return df.withColumns(fills)


def join_spine(spine: DataFrame, *counts: DataFrame) -> DataFrame:
    """Left-join area-year count tables onto the spine and zero-fill them.

    Each count table is keyed by ``(codmunres, ano)``. Count columns that a
    table does not supply are not added here.
    """
    panel = spine
    filled: list[str] = []
    for agg in counts:
        measures = [c for c in agg.columns if c not in ("codmunres", "ano")]
        panel = panel.join(agg.withColumnRenamed("codmunres", "codmun"), ["codmun", "ano"], "left")
        filled.extend(measures)
    return zero_fill(panel, filled)


def _has_rows(df: DataFrame) -> Column:
    """A scalar subquery that is true when ``df`` has any row."""
    return df.select((F.count(F.lit(1)) > 0).alias("has_rows")).scalar()


def capacity_snapshot(beds: DataFrame, physicians: DataFrame) -> DataFrame:
    """``(codmun, leitos_sus, medicos)`` per area present in either snapshot.

    ``physicians`` has a row for every area with staff, so that areas without a
    physician stay. An area missing from one table gets 0 there when that table
    has any rows, else null; the "has rows" tests are scalar subqueries, not joins.
    """
    joined = beds.join(physicians, "codmun", "full")
    return joined.select(
        "codmun",
        F.when(F.col("leitos_sus").isNotNull(), F.col("leitos_sus"))
        .when(_has_rows(beds), F.lit(0.0))
        .alias("leitos_sus"),
        F.when(F.col("medicos").isNotNull(), F.col("medicos"))
        .when(_has_rows(physicians), F.lit(0).cast("long"))
        .alias("medicos"),
    )


def join_capacity(panel: DataFrame, capacity: DataFrame) -> DataFrame:
    """Attach one capacity snapshot to every year of an area.

    An area missing from the snapshot gets 0 for a source that has rows; a
    source with no rows at all stays null, so "no data" is not mistaken for
    "no beds". Whether each source has rows is read from the snapshot itself
    (any non-null value) in one scalar subquery.
    """
    flags = capacity.select(
        F.struct(
            (F.count("leitos_sus") > 0).alias("beds"),
            (F.count("medicos") > 0).alias("docs"),
        ).alias("f")
    ).scalar()
    joined = panel.join(capacity.withColumn("__matched", F.lit(True)), "codmun", "left").withColumn("__has", flags)
    matched = F.col("__matched").isNotNull()
    return joined.withColumns(
        {
            "leitos_sus": F.when(matched, F.col("leitos_sus")).when(F.col("__has.beds"), F.lit(0.0)),
            "medicos": F.when(matched, F.col("medicos")).when(F.col("__has.docs"), F.lit(0).cast("long")),
        }
    ).drop("__has", "__matched")


# --- indicator expressions ----------------------------------------------------------

INDICATOR_EXPRESSIONS = {
    "tmi": lambda: safe_rate("obitos_infantis", "nascidos_vivos", 1000),
    "rmm": lambda: safe_rate("obitos_maternos", "nascidos_vivos", 100000),
    "apvp_taxa": lambda: safe_rate("apvp", "populacao", 1000),
    "mort_prematura_dcnt": lambda: safe_rate("obitos_dcnt_30_69", F.col("populacao") * ADULT_POPULATION_SHARE, 100000),
    "proporcao_obitos_evitaveis": lambda: safe_rate("obitos_evitaveis", "obitos_total"),
    "cobertura_esf_inv": lambda: F.lit(None).cast("double"),
    "cobertura_acs_inv": lambda: F.lit(None).cast("double"),
    "leitos_sus_inv": lambda: safe_rate("leitos_sus", "populacao", 1000),
    "medicos_inv": lambda: safe_rate("medicos", "populacao", 1000),
    "distancia_hospital": lambda: F.lit(None).cast("double"),
    "taxa_icsap": lambda: safe_rate("internacoes_icsap", "populacao", 10000),
    "taxa_cesareas_sus": lambda: safe_rate("partos_cesareos", "nascidos_vivos"),
    "prenatal_inadequado": lambda: safe_rate("prenatal_inadequado", "nascidos_vivos"),
    "internacao_dm": lambda: safe_rate("internacoes_dm", "populacao", 10000),
    "obitos_sem_assistencia": lambda: safe_rate("obitos_sem_assist", "obitos_total"),
    "flag_mal_definidos": lambda: safe_rate("obitos_mal_definidos", "obitos_total"),
}


def indicator(name: str) -> Column:
    """The Column that computes one indicator from panel counts."""
    return INDICATOR_EXPRESSIONS[name]().cast("double").alias(name)


def placeholder_indicator(df: DataFrame, name: str) -> Column:
    """A never-computed indicator: passed through if supplied, else a typed null."""
    return (F.col(name).cast("double") if name in df.columns else F.lit(None).cast("double")).alias(name)


def indicator_panel(spine: DataFrame, mortality: DataFrame, births: DataFrame, admissions: DataFrame, capacity: DataFrame | None) -> DataFrame:
    """The wide panel: keys, population, fifteen indicators, the quality ratio and counts.

    The inadequate-prenatal indicator takes the name of its count, as the
    published panel does; the count stays available as
    ``prenatal_inadequado_n``.
    """
    panel = join_spine(spine, mortality, births, admissions)
    if capacity is None:
        panel = panel.withColumns({"leitos_sus": F.lit(None).cast("double"), "medicos": F.lit(None).cast("long")})
    else:
        panel = join_capacity(panel, capacity)
    panel = panel.withColumnRenamed("prenatal_inadequado", "prenatal_inadequado_n")
    exprs = dict(INDICATOR_EXPRESSIONS)
    exprs["prenatal_inadequado"] = lambda: safe_rate("prenatal_inadequado_n", "nascidos_vivos")
    indicators = [
        placeholder_indicator(panel, n) if n in PLACEHOLDER_INDICATORS else exprs[n]().cast("double").alias(n)
        for n in INDICATOR_NAMES
    ]
    counts = [c for c in COUNT_COLUMNS if c != "prenatal_inadequado"]
    return panel.select(
        "codmun",
        "ano",
        "populacao",
        *indicators,
        exprs["flag_mal_definidos"]().cast("double").alias("flag_mal_definidos"),
        *counts,
        "prenatal_inadequado_n",
        "leitos_sus",
        "medicos",
    )


def latest_slice(df: DataFrame, year: int | None = None, year_col: str = "ano") -> DataFrame:
    """Rows of a given year, or of the greatest year present (a scalar subquery)."""
    if year is not None:
        return df.where(F.col(year_col) == F.lit(int(year)))
    return df.where(F.col(year_col) == df.select(F.max(year_col)).scalar())


def indicators_long(panel: DataFrame, names: Iterable[str] = INDICATOR_NAMES, keys: Iterable[str] = ("codmun", "ano"), smoothed_suffix: str = "_suavizado") -> DataFrame:
    """Wide indicators to long rows in catalogue order, nulls kept.

    ``valor_suavizado`` is the smoothed column where one exists, else the raw
    value. ``inline`` over an array of structs keeps null values, unlike SQL
    ``UNPIVOT``.
    """
    present = set(panel.columns)
    entries = []
    for i, name in enumerate(names, 1):
        if name not in present:
            continue
        smoothed = name + smoothed_suffix
        entries.append(
            F.struct(
                F.lit(i).alias("ordem"),
                F.lit(name).alias("indicador"),
                F.col(name).cast("double").alias("valor"),
                (F.col(smoothed) if smoothed in present else F.col(name)).cast("double").alias("valor_suavizado"),
            )
        )
    return panel.select(*keys, F.inline(F.array(*entries)))
