"""The end-to-end refresh: raw registries to a scored, published area-year panel.

Stages (each a DataFrame transformation; Spark plans the physical work):

1. Scan and aggregate each registry to area-year counts (one shuffle each).
2. Build the panel on the population spine, attach the capacity snapshot
   and locality metadata, and compute the fifteen indicators.
3. Smooth five rates with per-state empirical-Bayes priors.
4. Normalise all indicators between their pooled P5 and P95.
5. Per year: three PCA-weighted sub-indices, the 40/35/25 composite and
   its quintile class; k-means typology for the latest year.
6. Publish the snapshot, per-area profiles and score series.

The lineage is cut after the panel, after normalisation and after scoring by
writing each table to the session's shared folder (``spark.checkpoint.dir``)
and reading it back, so that events are scanned once and a lost executor
re-reads the last written table rather than recomputing from raw files.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areahealth.functions.catalog import (
    BLOCK_INDICATORS,
    BLOCK_WEIGHTS,
    INDICATOR_NAMES,
    INDICATORS,
    SMOOTHED_INDICATORS,
    SUBINDEX_COLUMNS,
    UNKNOWN_REGION,
    UNKNOWN_STATE,
)
from areahealth.functions.codes import region_of_state, round_half_even, state_of_code
from areahealth.operators import events, index, panel, scaling, smoothing, typology
from areahealth.session import materialize
from areahealth.sinks import documents
from areahealth.sources import geography, landing, population, registries

log = logging.getLogger(__name__)

# The fields that the counts read, for registries that have not landed.
DEATH_FIELDS = "codmunres string, ano int, idade_raw string, idade_anos double, causabas string, cid3 string, assistmed string"
BIRTH_FIELDS = "codmunres string, ano int, cesarea boolean, prenatal_inadequado boolean"
ADMISSION_FIELDS = "codmunres string, ano int, icsap boolean, diabetes boolean"

SCORE_FIELDS = ["icvs", "sub_desfechos", "sub_acesso", "sub_qualidade", "icvs_quintil"]
SUMMARY_FIELDS = ["codmunicipio", "nome", "uf", "regiao", "populacao"] + SCORE_FIELDS + ["cluster"]


@dataclass
class RefreshOptions:
    """Parameters of a refresh; the defaults reproduce the published index."""

    years: tuple[int, ...] | None = None  # all years with a population table
    borrow_population: bool = False  # also years with events only, on the nearer table
    ufs: tuple[str, ...] | None = None
    snapshot_year: int | None = None
    snapshot_month: int = 12
    consistent_units: bool = False
    restrict_spine: bool = False
    strict_chronic: bool = False
    n_clusters: int = typology.DEFAULT_CLUSTERS
    seed: int = typology.DEFAULT_SEED
    starts: int = typology.DEFAULT_STARTS
    block_weights: dict[str, float] = field(default_factory=lambda: dict(BLOCK_WEIGHTS))


def attach_metadata(df: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Attach name, state and region, replacing any existing copies.

    An area without metadata takes its state and region from its code and
    the name ``Município <code>``.
    """
    df = df.drop(*[c for c in ("nome", "uf", "regiao") if c in df.columns])
    if dimension is not None:
        # One entry per code, chosen by value rather than by row order, so a
        # rerun attaches the same name even if two localities share a code.
        meta = dimension.groupBy("codmun").agg(F.min(F.struct("nome", "uf", "regiao")).alias("__m")).select("codmun", "__m.*")
        df = df.join(meta, "codmun", "left")
    else:
        df = df.withColumns({"nome": F.lit(None).cast("string"), "uf": F.lit(None).cast("string"), "regiao": F.lit(None).cast("string")})
    uf = F.coalesce(F.col("uf"), state_of_code("codmun", UNKNOWN_STATE))
    return df.withColumns(
        {
            "nome": F.coalesce(F.col("nome"), F.concat(F.lit("Município "), F.col("codmun"))),
            "uf": uf,
            "regiao": F.coalesce(F.col("regiao"), region_of_state(uf, UNKNOWN_REGION)),
        }
    )


def event_years(spark: SparkSession, root: str) -> list[int]:
    """The file years of all deaths, births and admissions that have landed."""
    years = set()
    for name in (landing.DEATHS, landing.BIRTHS, landing.ADMISSIONS):
        try:
            rows = landing.read_source(spark, root, name)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        years |= {r["ano"] for r in rows.select(F.col("ano").cast("int").alias("ano")).distinct().collect()}
    return sorted(years - {None})


def build_panel(spark: SparkSession, root: str, opts: RefreshOptions) -> DataFrame:
    """Counts, capacity, metadata and indicators on the population spine.

    A source that has not landed counts as empty. Without any population table
    every known area gets a row with null population.
    """

    def landed(scan: Callable[[], DataFrame], schema: str) -> DataFrame:
        try:
            return scan()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("continuing without a source: %s", exc)
            return spark.createDataFrame([], schema)

    def source(name: str, schema: str) -> DataFrame:
        return landed(lambda: landing.read_source(spark, root, name), schema)

    localities = source(landing.LOCALITIES, "id long, nome string, microrregiao struct<mesorregiao: struct<UF: struct<sigla: string>>>")
    office = "ordem int, D1C string, ano int, V string"
    tables = population.year_tables(source(landing.POPULATION, office), source(landing.CENSUS, office))
    present = population.present_years(tables)
    years = opts.years or present or population.DEFAULT_YEARS
    if present and not opts.years:
        later = [y for y in event_years(spark, root) if y > min(present) and y not in present]
        if later and not opts.borrow_population:
            log.warning("events of %s are left out, as no population table covers them; borrow_population keeps them", later)
        elif later:
            years = sorted({*present, *later})
            log.warning("events of %s use the nearer of the last estimate and the census", later)
    spine = population.population_for_years(tables, years) if present else population.fallback_spine(localities, years)

    deaths = landed(lambda: registries.scan_deaths(spark, root, opts.ufs, years), DEATH_FIELDS)
    births = landed(lambda: registries.scan_births(spark, root, opts.ufs, years), BIRTH_FIELDS)
    adms = landed(lambda: registries.scan_admissions(spark, root, opts.ufs, years), ADMISSION_FIELDS)
    snapshot = (opts.ufs, [opts.snapshot_year or max(years)], [opts.snapshot_month])
    beds = landed(lambda: registries.scan_beds(spark, root, *snapshot), "codmun string, leitos_sus double")
    staff = landed(lambda: registries.scan_professionals(spark, root, *snapshot), "codmun string, cbo string")
    capacity = panel.capacity_snapshot(events.beds_by_area(beds), events.physicians_by_staffed_area(staff))
    if opts.restrict_spine and opts.ufs:
        spine = spine.where(state_of_code("codmun").isin(list(opts.ufs)))
    wide = panel.indicator_panel(
        spine,
        events.mortality_counts(deaths, opts.strict_chronic),
        events.birth_counts(births),
        events.admission_counts(adms),
        capacity,
    )
    return attach_metadata(wide, geography.locality_dimension(localities))


def normalise_panel(df: DataFrame, opts: RefreshOptions) -> DataFrame:
    """Smooth the five rates per state, then normalise all fifteen indicators."""
    smoothed = smoothing.smooth_indicators(
        df,
        SMOOTHED_INDICATORS,
        group="uf",
        consistent_units=opts.consistent_units,
        copy=[n for n in INDICATOR_NAMES if n not in {s[0] for s in SMOOTHED_INDICATORS}],
        keep=materialize,
    )
    inverted = [i.name for i in INDICATORS if i.inverted]
    return scaling.robust_normalize(smoothed, INDICATOR_NAMES, invert=inverted, prefer_smoothed="_suavizado", keep=materialize)


def score_panel(df: DataFrame, opts: RefreshOptions) -> DataFrame:
    """Three sub-indices, the composite and its quintile class, per year."""
    blocks = {SUBINDEX_COLUMNS[b]: [f"{c}_norm" for c in cols] for b, cols in BLOCK_INDICATORS.items()}
    # The fitted tables hold a few numbers per year; writing them once keeps
    # the covariance solve and the percentile fit from running in every branch.
    out = index.subindex_scores(df, blocks, group="ano", keep=materialize)
    weights = {SUBINDEX_COLUMNS[b]: w for b, w in opts.block_weights.items()}
    # Quintiles read the composite twice (histogram and join back); writing it
    # once keeps the sub-index plan from running in both branches.
    out = materialize(index.composite_index(out, weights, output="icvs"), "composite")
    return index.rank_quintiles(out, "icvs", group="ano", output="icvs_quintil")


def cluster_latest(scored: DataFrame, opts: RefreshOptions) -> DataFrame:
    """K-means typology of the latest year, renumbered by mean composite; other years null."""
    subs = list(SUBINDEX_COLUMNS.values())
    latest = panel.latest_slice(scored).select("codmun", "ano", "populacao", "icvs", *subs)
    feats, zcols = typology.cluster_features(latest, subs)
    labelled = typology.kmeans_typology(feats, zcols, opts.n_clusters, opts.seed, opts.starts)
    labelled = typology.order_clusters(labelled, "cluster", "icvs")
    labels = labelled.select("codmun", "ano", "cluster")
    return scored.join(labels, ["codmun", "ano"], "left")


def scored_panel(spark: SparkSession, root: str, opts: RefreshOptions) -> DataFrame:
    """Indicators, smoothed and normalised values and scores, without the typology."""
    panel_df = materialize(build_panel(spark, root, opts), "panel")
    normalised = materialize(normalise_panel(panel_df, opts), "normalised")
    return materialize(score_panel(normalised, opts), "scored")


def refresh(spark: SparkSession, root: str, opts: RefreshOptions | None = None) -> DataFrame:
    """The scored panel: indicators, smoothed and normalised values, scores and clusters."""
    opts = opts or RefreshOptions()
    return cluster_latest(scored_panel(spark, root, opts), opts)


def summaries(scored: DataFrame) -> DataFrame:
    """The published summary columns of every scored row."""
    return scored.withColumn("codmunicipio", F.col("codmun")).withColumn("populacao", F.col("populacao").cast("long"))


def publish(scored: DataFrame, out_dir: str, by_area: bool = False) -> dict[str, str]:
    """Write the snapshot, per-area profiles and score series under ``out_dir``."""
    from areahealth.operators import explore

    rows = summaries(scored)
    paths = {k: os.path.join(out_dir, k) for k in ("snapshot", "profiles", "series")}
    names = rows.select("codmun", "nome")
    snapshot = documents.snapshot_document(rows, names, [f for f in SUMMARY_FIELDS if f != "nome"])
    documents.write_document(snapshot.withColumnRenamed("anos", "anos_disponiveis"), paths["snapshot"])
    long = panel.indicators_long(rows)
    long = long.withColumns({c: round_half_even(c, 2) for c in ("valor", "valor_suavizado")})
    profiles = documents.profile_documents(rows, long, SUMMARY_FIELDS, SCORE_FIELDS)
    documents.write_profiles(profiles, paths["profiles"], by_area)
    series = documents.series_document(explore.series_rollup(rows, "icvs"), mean="icvs_medio")
    documents.write_document(series, paths["series"])
    return paths
