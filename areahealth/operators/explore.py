"""Exploration queries over a scored panel: series, summaries, rankings, peers.

They answer, for every area at once, what the atlas pages ask for one area
at a time. Inputs are scored area-year panels (one row per area and year),
so per-year groups are bounded by the number of areas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areahealth.functions.codes import cluster_label, gauge_band, gauge_value, quintile_label, score_band
from areahealth.operators.index import sorted_positions
from areahealth.operators.panel import latest_slice

NATIONAL, BY_STATE, BY_REGION = "nacional", "uf", "regiao"


def cents_mean(score: str) -> Column:
    """Mean of a two-decimal score summed as integer hundredths.

    The sum is exact, so the mean does not depend on summation order.
    """
    cents = F.rint(F.col(score) * 100).cast("long")
    return F.try_divide(F.sum(cents), F.count(cents)) / 100


def series_rollup(df: DataFrame, score: str, state: str = "uf", region: str = "regiao", year: str = "ano") -> DataFrame:
    """Yearly mean score and area count nationally, per state and per region.

    One grouping-sets aggregate; ``grouping_id`` separates the national
    total from a null group, and null state or region groups are dropped.
    ``n_municipios`` counts rows, null scores included.
    """
    agg = df.groupingSets(
        [[year], [year, state], [year, region]], year, state, region
    ).agg(
        F.grouping_id(year, state, region).alias("__gid"),
        cents_mean(score).alias("media_indice"),
        F.count(F.lit(1)).alias("n_municipios"),
    )
    nivel = F.when(F.col("__gid") == 3, F.lit(NATIONAL)).when(F.col("__gid") == 1, F.lit(BY_STATE)).otherwise(F.lit(BY_REGION))
    grupo = F.when(F.col("__gid") == 1, F.col(state)).when(F.col("__gid") == 2, F.col(region))
    out = agg.select(
        nivel.alias("nivel"),
        grupo.cast("string").alias("grupo"),
        F.col(year).cast("int").alias("ano"),
        F.col("media_indice").cast("double"),
        F.col("n_municipios").cast("long"),
    )
    return out.where((F.col("nivel") == NATIONAL) | F.col("grupo").isNotNull())


def index_summary(df: DataFrame, score: str, year: str = "ano") -> DataFrame:
    """Per year: count, mean, exact median and sample standard deviation of a score."""
    x = F.col(score).cast("double")
    return df.groupBy(year).agg(
        F.count(x).alias("n"),
        cents_mean(score).alias("media"),
        F.median(x).alias("mediana"),
        F.stddev_samp(x).alias("desvio"),
    ).select(F.col(year).cast("int").alias(year), F.col("n").cast("long"), "media", "mediana", "desvio")


def selection_summary(df: DataFrame, score: str, uf: str | None = None, state: str = "uf") -> DataFrame:
    """Count and mean of non-null scores in the latest year, nationally and per state.

    With ``uf`` only that state's row is returned. The national row has a
    null state.
    """
    latest = latest_slice(df)
    if uf is not None:
        latest = latest.where(F.col(state) == uf)
        return latest.agg(F.lit(uf).alias("uf"), F.count(score).alias("n"), cents_mean(score).alias("media"))
    agg = latest.rollup(state).agg(
        F.grouping_id(state).alias("__gid"), F.count(score).alias("n"), cents_mean(score).alias("media")
    )
    agg = agg.where((F.col("__gid") == 1) | F.col(state).isNotNull())
    return agg.select(F.col(state).alias("uf"), F.col("n").cast("long"), F.col("media").cast("double"))


def benchmark_medians(df: DataFrame, score: str, cluster: str = "cluster", key: str = "codmun", default: float = 50.0) -> DataFrame:
    """Each area's score beside the exact national and same-cluster medians, latest year.

    Medians ignore null scores; with no values the benchmark is 50. The
    cluster medians are a small per-cluster table joined back.
    """
    latest = latest_slice(df)
    national = latest.select(F.median(F.col(score).cast("double"))).scalar()
    per_cluster = latest.groupBy(cluster).agg(F.median(F.col(score).cast("double")).alias("__mc"))
    out = latest.join(per_cluster, cluster, "left")
    return out.select(
        key,
        F.col(score).cast("double").alias(score),
        F.coalesce(national, F.lit(default)).alias("mediana_nacional"),
        F.coalesce(F.col("__mc"), F.lit(default)).alias("mediana_cluster"),
    )


def distinct_dimensions(df: DataFrame, state: str = "uf", year: str = "ano") -> DataFrame:
    """Sorted distinct states and years, ``(kind, value, ordem)``, for menus and year lists."""
    states = df.select(F.lit("uf").alias("kind"), F.col(state).cast("string").alias("value")).where(F.col("value").isNotNull())
    years = df.select(F.lit("ano").alias("kind"), F.col(year).cast("int").alias("__y")).distinct()
    years = years.select("kind", F.col("__y").cast("string").alias("value"), F.col("__y").alias("__o"))
    states = states.distinct().select("kind", "value", F.col("value").alias("__o"))
    w_state = Window.partitionBy("kind").orderBy("__o")
    return (
        years.withColumn("ordem", F.row_number().over(w_state)).drop("__o")
        .unionByName(states.withColumn("ordem", F.row_number().over(w_state)).drop("__o"))
        .select("kind", "value", F.col("ordem").cast("int"))
    )


def top_vulnerable(df: DataFrame, score: str, limit: int = 10, state: str = "uf", key: str = "codmun") -> DataFrame:
    """The ``limit`` highest scores nationally (``escopo`` null) and within each state.

    Rows are copied once per scope with ``explode``; the ``row_number <=
    limit`` filter lets Spark keep only each task's top rows before the
    shuffle, so the national scope never gathers every row in one task.
    """
    scored = df.where(F.col(score).isNotNull())
    uf = F.col(state).cast("string")
    scopes = F.concat(
        F.array(F.lit(None).cast("string")),
        F.when(uf.isNotNull(), F.array(uf)).otherwise(F.array().cast("array<string>")),
    )
    scoped = scored.select(key, F.col(score).cast("double").alias(score), F.explode(scopes).alias("escopo"))
    w = Window.partitionBy("escopo").orderBy(F.col(score).desc(), F.col(key).asc())
    ranked = scoped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("escopo", F.col("rank").cast("int"), key, score)


def area_history(df: DataFrame, scores: Iterable[str], key: str = "codmun", year: str = "ano", output: str = "historico") -> DataFrame:
    """Per area, its year-ordered array of ``(ano, scores...)`` structs; null scores kept."""
    entry = F.struct(F.col(year).cast("int").alias("ano"), *[F.col(s) for s in scores])
    return df.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias(output))


def score_trend(df: DataFrame, score: str, key: str = "codmun", year: str = "ano", step: float = 0.5) -> DataFrame:
    """Last minus previous available year of each area's score, with direction and class.

    The previous year is the next smaller year present, even across a gap.
    Only areas whose two latest rows both have a score are returned.
    """
    w = Window.partitionBy(key).orderBy(F.col(year).desc())
    ranked = df.select(key, year, score, F.row_number().over(w).alias("__r"), F.lead(score).over(w).alias("__prev"), F.lead(year).over(w).alias("__py"))
    last = ranked.where((F.col("__r") == 1) & F.col("__py").isNotNull() & F.col(score).isNotNull() & F.col("__prev").isNotNull())
    delta = F.col(score) - F.col("__prev")
    return last.select(
        key,
        F.col(year).cast("int").alias("ano"),
        delta.alias("delta"),
        F.when(delta > 0, "up").when(delta < 0, "down").otherwise("flat").alias("direcao"),
        F.when(delta > step, "up").when(delta < -step, "down").otherwise("neutral").alias("classe"),
    )


def similar_areas(df: DataFrame, score: str, cluster: str = "cluster", key: str = "codmun", k: int = 6) -> DataFrame:
    """For every area, the ``k`` other areas of its cluster with the closest score.

    Ordered by absolute gap, then code. Without a quadratic self-join: for
    each distinct score value only the ``k + 1`` smallest codes can ever be
    chosen, and only the ``k`` nearest distinct values on either side can
    hold a chosen peer. Candidates are gathered from those values (at most
    ``(2k + 1) * (k + 1)`` per area), then ranked.
    """
    base = df.where(F.col(score).isNotNull() & F.col(cluster).isNotNull()).select(
        key, cluster, F.col(score).cast("double").alias("__s")
    )
    reps = base.withColumn(
        "__ord", F.row_number().over(Window.partitionBy(cluster, "__s").orderBy(key))
    ).where(F.col("__ord") <= k + 1).drop("__ord")
    # Only distinct values are numbered, so a cluster's areas are never sorted in one task.
    values = sorted_positions(base.select(cluster, "__s").distinct(), [cluster, "__s"], cluster, output="__i").drop("__n")
    near = values.select(
        cluster,
        F.col("__s").alias("__own"),
        F.explode(F.sequence(F.col("__i") - k, F.col("__i") + k)).alias("__j"),
    )
    near = near.join(values.select(cluster, F.col("__i").alias("__j"), F.col("__s").alias("__ps")), [cluster, "__j"])
    cands = near.join(
        reps.select(cluster, F.col("__s").alias("__ps"), F.col(key).alias("par")), [cluster, "__ps"]
    ).select(cluster, F.col("__own").alias("__s"), "__ps", "par")
    pairs = base.join(cands, [cluster, "__s"]).where(F.col(key) != F.col("par"))
    gap = F.abs(F.col("__s") - F.col("__ps"))
    ranked = pairs.select(key, "par", gap.alias("diferenca")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy("diferenca", "par"))
    )
    return ranked.where(F.col("rank") <= k).select(key, F.col("rank").cast("int"), "par", "diferenca")


def score_labels(df: DataFrame, score: str, quintile: str, cluster: str) -> DataFrame:
    """Display labels: fixed-width band, quintile label and cluster label."""
    return df.withColumns(
        {
            "faixa": score_band(score),
            "rotulo": quintile_label(quintile),
            "tipologia": cluster_label(cluster),
        }
    )


def indicator_gauge(df: DataFrame, value: str) -> DataFrame:
    """A 0-1 indicator as a 1-99 gauge and its five-level band."""
    return df.withColumn("gauge", gauge_value(value)).withColumn("banda", gauge_band("gauge"))


def join_boundaries_scores(features: DataFrame, scores: DataFrame, score: str, uf_sel: str | None = None, key: str = "codmun") -> DataFrame:
    """Each boundary feature with its area's score (null if unmatched).

    ``fora`` marks features outside ``uf_sel`` when a state is chosen. The
    score table holds one row per area; adaptive execution broadcasts it
    when its measured size allows.
    """
    out = features.join(scores.select(key, score), key, "left")
    fora = F.lit(False) if uf_sel is None else F.coalesce(F.col("uf") != F.lit(uf_sel), F.lit(True))
    return out.withColumn("fora", fora)


def stage_diagnostics(df: DataFrame, smoothed_pairs: Iterable[tuple[str, str]], normalised: Iterable[str]) -> DataFrame:
    """One row: panel rows, values changed by smoothing and non-null normalised values.

    A value counts as changed when raw and smoothed differ null-safely, so a
    null rate left null is unchanged.
    """
    changed = [F.count_if(~F.col(raw).eqNullSafe(F.col(sm))) for raw, sm in smoothed_pairs]
    filled = [F.count(F.col(c)) for c in normalised]
    total_changed = sum(changed[1:], changed[0]) if changed else F.lit(0)
    total_filled = sum(filled[1:], filled[0]) if filled else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("linhas"),
        total_changed.cast("long").alias("suavizados"),
        total_filled.cast("long").alias("normalizados"),
    )


def indicator_details(long: DataFrame) -> DataFrame:
    """Label long indicator rows for display, as the area profile lists them.

    ``long`` holds ``(..., indicador, valor, valor_suavizado)`` rows (see
    ``panel.indicators_long``). Adds the page name (an unknown indicator is
    labelled with its own name), the block name (empty when unknown), the
    raw and smoothed values as text and a 1-99 gauge of the raw value.
    Proportions are shown as percentages with one decimal, other values with
    two decimals; a missing raw value reads ``N/D`` and a missing smoothed
    value ``—``. The catalogue is a literal map, so no join is needed.
    """
    from areahealth.functions.catalog import INDICATORS, PAGE_BLOCKS, PAGE_LABELS
    from areahealth.functions.codes import literal_map

    names = literal_map(PAGE_LABELS)
    blocks = literal_map({i.name: PAGE_BLOCKS[i.block] for i in INDICATORS})
    percent = [i.name for i in INDICATORS if i.percent]
    ind = F.col("indicador")

    def text(v: Column, missing: str) -> Column:
        shown = F.when(ind.isin(percent), F.concat(F.format_string("%.1f", v * 100), F.lit("%"))).otherwise(
            F.format_string("%.2f", v)
        )
        return F.when(v.isNull(), F.lit(missing)).otherwise(shown)

    return long.withColumns(
        {
            "nome_indicador": F.coalesce(F.try_element_at(names, ind), ind),
            "subindice": F.coalesce(F.try_element_at(blocks, ind), F.lit("")),
            "valor_texto": text(F.col("valor"), "N/D"),
            "suavizado_texto": text(F.col("valor_suavizado"), "—"),
            "percentil": F.when(F.col("valor").isNotNull(), gauge_value("valor")),
        }
    )
