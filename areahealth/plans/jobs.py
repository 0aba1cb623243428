"""Ready-to-run jobs over a landing folder.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset
per source (``death_records.parquet``, ``population_estimates.parquet`` and
so on), and returns a lazy DataFrame. Jobs that publish or write files take
their output folder from the shared folder of the session (see
``areahealth.session``) unless one is given.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areahealth.functions.catalog import INDICATOR_NAMES
from areahealth.operators import access, events, panel, reconciliation
from areahealth.session import materialize, output_dir
from areahealth.sources import geography, landing, population, registries

log = logging.getLogger(__name__)

SNAPSHOT_YEAR = 2022
SNAPSHOT_MONTH = 12
MAX_RECORDS_PER_FILE = 5_000_000


# --- ingest -----------------------------------------------------------------------


def deaths(spark: SparkSession, root: str) -> DataFrame:
    """Conformed death certificates of every landed file, with area, decoded age and cause category."""
    return registries.scan_deaths(spark, root)


def births(spark: SparkSession, root: str) -> DataFrame:
    """Conformed live-birth records of every landed file, with area and care fields."""
    return registries.scan_births(spark, root)


def admissions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed admission forms of every landed file, with area, diagnosis flags, days and value."""
    return registries.scan_admissions(spark, root)


# --- death measures ---------------------------------------------------------------


def mortality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per residence area and year with all seven measures and years of life lost."""
    return events.mortality_counts(deaths(spark, root))


def infant_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths under one year of age per residence area and year."""
    return events.count_by_area_year(deaths(spark, root), "obitos_infantis", events.infant_death())


def maternal_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths with an obstetric underlying cause per residence area and year."""
    return events.count_by_area_year(deaths(spark, root), "obitos_maternos", events.maternal_death())


def years_of_life_lost(spark: SparkSession, root: str) -> DataFrame:
    """Potential years of life lost before 75 per residence area and year."""
    d = deaths(spark, root).where(F.col("codmunres").isNotNull())
    return d.groupBy("codmunres", "ano").agg(F.sum(events.years_lost()).cast("double").alias("apvp"))


def premature_chronic_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Chronic-disease deaths at 30-69 (and diabetes at any age) per area and year."""
    return events.count_by_area_year(deaths(spark, root), "obitos_dcnt_30_69", events.premature_chronic_death())


def strict_chronic_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Chronic-disease deaths with the 30-69 band on every group and chronic respiratory codes only."""
    return events.count_by_area_year(
        deaths(spark, root), "obitos_dcnt_30_69", events.premature_chronic_death(strict=True)
    )


def avoidable_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths from avoidable causes per residence area and year."""
    return events.count_by_area_year(deaths(spark, root), "obitos_evitaveis", events.avoidable_death())


def unassisted_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths without medical assistance per residence area and year."""
    return events.count_by_area_year(deaths(spark, root), "obitos_sem_assist", events.unassisted_death())


def ill_defined_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths with an ill-defined underlying cause per residence area and year."""
    return events.count_by_area_year(deaths(spark, root), "obitos_mal_definidos", events.ill_defined_death())


def classify_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Row-level flags of every death certificate."""
    return events.classify_deaths(deaths(spark, root))


# --- births, admissions, facilities -----------------------------------------------


def birth_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live births per residence area and year with caesarean and inadequate-prenatal births."""
    return events.birth_counts(births(spark, root))


def admission_counts(spark: SparkSession, root: str) -> DataFrame:
    """Admissions per residence area and year with sensitive-condition and diabetes admissions."""
    return events.admission_counts(admissions(spark, root))


def admission_stay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Admissions, days and value per residence area and year."""
    return events.admission_stay_summary(admissions(spark, root))


def snapshot_beds(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Bed rows of one facility snapshot month; year and month prune the scan."""
    return registries.scan_beds(spark, root, years=[year], months=[month])


def snapshot_staff(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Professional rows of one facility snapshot month; year and month prune the scan."""
    return registries.scan_professionals(spark, root, years=[year], months=[month])


def beds_by_area(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Public beds per area from one snapshot month (December 2022 by default)."""
    return events.beds_by_area(snapshot_beds(spark, root, year, month))


def physicians_by_area(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Physician rows per area from one snapshot month."""
    return events.physicians_by_area(snapshot_staff(spark, root, year, month))


def distinct_physicians_by_area(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Distinct physicians per area from one snapshot month."""
    return events.distinct_physicians_by_area(snapshot_staff(spark, root, year, month))


def capacity_snapshot(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Public beds and physician rows per area from one December snapshot."""
    return panel.capacity_snapshot(
        beds_by_area(spark, root, year, month),
        events.physicians_by_staffed_area(snapshot_staff(spark, root, year, month)),
    )


def late_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Share inputs of late registration: deaths and births filed after the event year."""
    return events.late_registrations(
        {
            "obito": (landing.conform(landing.read_source(spark, root, landing.DEATHS), {"ano": ("ano", "int"), "uf": ("uf", "string"), "d": ("DTOBITO", "string")}), "d"),
            "nascimento": (landing.conform(landing.read_source(spark, root, landing.BIRTHS), {"ano": ("ano", "int"), "uf": ("uf", "string"), "d": ("DTNASC", "string")}), "d"),
        }
    )


# --- population and geography ------------------------------------------------------


def valid_population(spark: SparkSession, root: str) -> DataFrame:
    """Parsed yearly estimates, headers and invalid rows dropped, repeats kept."""
    return population.valid_population(landing.read_source(spark, root, landing.POPULATION))


def dedupe_census(spark: SparkSession, root: str) -> DataFrame:
    """One census row per area, the first valid one in response order."""
    return population.dedupe_census(landing.read_source(spark, root, landing.CENSUS))


def population_spine(spark: SparkSession, root: str) -> DataFrame:
    """Area-year population spine for 2016-2022."""
    return population.read_spine(spark, root)


def population_proxy_year(spark: SparkSession, root: str, years=tuple(range(2016, 2025))) -> DataFrame:
    """Population for 2016-2024, borrowing the nearer anchor table for years without one."""
    return population.read_spine(spark, root, years)


def fallback_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every known area for every year 2016-2022 with null population."""
    return population.fallback_spine(landing.read_source(spark, root, landing.LOCALITIES))


def locality_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per area with name, state and region."""
    return geography.locality_dimension(landing.read_source(spark, root, landing.LOCALITIES))


def search_areas(spark: SparkSession, root: str, query: str = "vila") -> DataFrame:
    """The first 15 areas by code whose name and state contain ``query``."""
    return geography.search_areas(locality_dimension(spark, root), query)


def boundary_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Boundary features keyed by area code with coordinates rounded to four decimals.

    The merged features are also written as GeoJSON text, one feature per
    line, in one folder per state under ``boundaries`` in ``out_dir`` (default:
    a new output folder). Returns the feature table.
    """
    from areahealth.sinks import documents

    features = geography.boundary_features(landing.read_source(spark, root, landing.BOUNDARIES))
    target = os.path.join(out_dir or output_dir(spark, "published"), "boundaries")
    documents.write_geojson_lines(features, target, ["codmun", "uf"], partition_by=["uf"])
    return features


def state_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of each state's features."""
    return geography.state_bounds(geography.parsed_features(landing.read_source(spark, root, landing.BOUNDARIES)))


def rule_typology(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based type of every spine row from its population and region."""
    from areahealth.operators import typology

    return typology.rule_typology(population_spine(spark, root))


# --- spine joins and indicators ---------------------------------------------------


def join_spine(spark: SparkSession, root: str) -> DataFrame:
    """Deaths, births and admissions per spine row, zero-filled."""
    return panel.join_spine(
        population_spine(spark, root),
        events.count_by_area_year(deaths(spark, root), "obitos_total"),
        events.count_by_area_year(births(spark, root), "nascidos_vivos"),
        events.count_by_area_year(admissions(spark, root), "internacoes_total"),
    ).select("codmun", "ano", "populacao", "obitos_total", "nascidos_vivos", "internacoes_total")


def _rates(spark: SparkSession, root: str, sources: str) -> DataFrame:
    counts = []
    if "d" in sources:
        counts.append(mortality_counts(spark, root))
    if "b" in sources:
        counts.append(birth_counts(spark, root))
    if "a" in sources:
        counts.append(admission_counts(spark, root))
    return panel.join_spine(population_spine(spark, root), *counts)


def _indicators(df: DataFrame, *names: str) -> DataFrame:
    return df.select("codmun", "ano", *[panel.indicator(n) for n in names])


def infant_mortality_rate(spark: SparkSession, root: str) -> DataFrame:
    """Infant deaths per 1,000 live births per spine row."""
    return _indicators(_rates(spark, root, "db"), "tmi")


def maternal_mortality_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Maternal deaths per 100,000 live births per spine row."""
    return _indicators(_rates(spark, root, "db"), "rmm")


def life_years_lost_rate(spark: SparkSession, root: str) -> DataFrame:
    """Years of life lost per 1,000 residents per spine row."""
    return _indicators(_rates(spark, root, "d"), "apvp_taxa")


def premature_chronic_rate(spark: SparkSession, root: str) -> DataFrame:
    """Premature chronic deaths per 100,000 residents aged 30-69 (45% of the population)."""
    return _indicators(_rates(spark, root, "d"), "mort_prematura_dcnt")


def avoidable_death_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of deaths from avoidable causes per spine row."""
    return _indicators(_rates(spark, root, "d"), "proporcao_obitos_evitaveis")


def death_quality_shares(spark: SparkSession, root: str) -> DataFrame:
    """Unassisted-death and ill-defined-cause shares per spine row."""
    return _indicators(_rates(spark, root, "d"), "obitos_sem_assistencia", "flag_mal_definidos")


def birth_care_shares(spark: SparkSession, root: str) -> DataFrame:
    """Caesarean and inadequate-prenatal shares of live births per spine row."""
    return _indicators(_rates(spark, root, "b"), "taxa_cesareas_sus", "prenatal_inadequado")


def admission_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sensitive-condition and diabetes admissions per 10,000 residents per spine row."""
    return _indicators(_rates(spark, root, "a"), "taxa_icsap", "internacao_dm")


def capacity_density(spark: SparkSession, root: str) -> DataFrame:
    """Public beds and physicians per 1,000 residents from the December 2022 snapshot."""
    df = panel.join_capacity(population_spine(spark, root), capacity_snapshot(spark, root))
    return _indicators(df, "leitos_sus_inv", "medicos_inv")


def placeholder_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The three never-computed indicators as typed nulls on every spine row."""
    spine = population_spine(spark, root)
    return spine.select("codmun", "ano", *[panel.placeholder_indicator(spine, n) for n in panel.PLACEHOLDER_INDICATORS])


def indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """The wide area-year panel with all fifteen indicators, the quality ratio and counts."""
    return panel.indicator_panel(
        population_spine(spark, root),
        mortality_counts(spark, root),
        birth_counts(spark, root),
        admission_counts(spark, root),
        capacity_snapshot(spark, root),
    )


# --- ingest to clean tables ---------------------------------------------------------


def _ingest(spark: SparkSession, root: str, source: str, conform: Callable[[DataFrame], DataFrame], partition_by: list[str], out_dir: str | None) -> DataFrame:
    """Write a conformed table partitioned for pruning, and the list of unreadable files.

    Each run writes to a new folder in ``out_dir``. Files are read strictly. If
    that fails, every file is read through to find the damaged ones, and all others
    are written in a second attempt; a failure with another cause is raised. The
    damaged files are listed with the reason in ``unreadable`` beside the table.
    Returns the clean table as read back.
    """
    run = os.path.join(out_dir, f"{source}-{uuid.uuid4().hex[:12]}") if out_dir else output_dir(spark, source)

    def write(name: str, without: Iterable[str] = ()) -> DataFrame:
        clean = conform(landing.read_source(spark, root, source, without))
        # Rows are clustered by the partition columns so few tasks write each
        # partition; the rebalance hint lets adaptive execution split a hot
        # partition (one state can hold a large share of the rows) over several
        # tasks and merge small ones, and a row cap per file bounds file size.
        (
            clean.hint("rebalance", *partition_by)
            .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*partition_by)
            .parquet(os.path.join(run, name))
        )
        return spark.read.schema(clean.schema).parquet(os.path.join(run, name)).select(*clean.columns)

    unreadable = os.path.join(run, "unreadable")
    try:
        table = write("table")
        spark.createDataFrame([], "path string, error string").write.parquet(unreadable)
        return table
    except (PySparkException, Py4JJavaError):
        landing.unreadable_files(spark, root, source).write.parquet(unreadable)
        damaged = [r["path"] for r in spark.read.parquet(unreadable).select("path").collect()]
        if not damaged:
            raise
    log.warning("%d unreadable %s files are listed in %s", len(damaged), source, unreadable)
    return write("readable", damaged)


def ingest_death_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean per-death table partitioned by year and state."""
    return _ingest(spark, root, landing.DEATHS, registries.deaths, ["ano", "uf"], out_dir)


def ingest_birth_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean per-birth table with care flags, partitioned by year and state."""
    return _ingest(spark, root, landing.BIRTHS, lambda raw: registries.births(raw).drop("dtnasc"), ["ano", "uf"], out_dir)


def ingest_admission_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean per-admission table with diagnosis flags, partitioned by year, state and month."""
    columns = ["n_aih", "codmunres", "ano", "mes", "uf", "cid3", "val_tot", "dias", "icsap", "diabetes"]
    return _ingest(spark, root, landing.ADMISSIONS, lambda raw: registries.admissions(raw).select(*columns), ["ano", "uf", "mes"], out_dir)


def ingest_facility_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean bed and staff tables of all snapshots, and the capacity history that they give.

    Column names differ between files, and each file is read by its own. The tables lie in a new
    folder under ``out_dir``, partitioned by year, month and state; ``skipped`` lists the files that
    could not be read or lack a needed column, with the reason.
    """
    run = os.path.join(out_dir, uuid.uuid4().hex[:12]) if out_dir else output_dir(spark, "facilities")
    skipped, tables = [], {}
    for source, aliases, scan in (
        (landing.BEDS, registries.BED_ALIASES, registries.scan_beds),
        (landing.STAFF, registries.STAFF_ALIASES, registries.scan_professionals),
    ):
        files = landing.file_layouts(spark, root, source, aliases)
        skipped.append(files.where("error is not null").select(F.lit(source).alias("source"), "path", "error"))
        rows, path = scan(spark, root, months=None), os.path.join(run, source)
        rows.hint("rebalance", "ano", "mes", "uf").write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("ano", "mes", "uf").parquet(path)
        tables[source] = spark.read.schema(rows.schema).parquet(path)
    skipped[0].unionByName(skipped[1]).write.parquet(os.path.join(run, "skipped"))
    return events.capacity_history(tables[landing.BEDS], tables[landing.STAFF])


def hospital_distance(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, month: int = SNAPSHOT_MONTH) -> DataFrame:
    """Kilometres from every area to the nearest one with public hospital beds in a snapshot month."""
    features = geography.parsed_features(landing.read_source(spark, root, landing.BOUNDARIES))
    return access.hospital_distance(features, beds_by_area(spark, root, year, month))


def event_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Account for every death, birth and admission record by source, file year and state.

    The records that the panel does not have are written as they came, with the reason in ``classe``,
    to one table per source in a new folder under ``out_dir``.
    """
    run = os.path.join(out_dir, uuid.uuid4().hex[:12]) if out_dir else output_dir(spark, "lost-records")
    spine, counts = materialize(population_spine(spark, root), "spine"), None
    for label, source, residence in (("obito", landing.DEATHS, "CODMUNRES"), ("nascimento", landing.BIRTHS, "CODMUNRES"), ("internacao", landing.ADMISSIONS, "MUNIC_RES")):
        rows = reconciliation.classify_reach(landing.read_source(spark, root, source), residence, spine)
        rows.where(F.col("classe") != reconciliation.COUNTED).write.partitionBy("classe").parquet(os.path.join(run, source))
        part = reconciliation.reconcile(rows).select(F.lit(label).alias("fonte"), "*")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# --- the index ----------------------------------------------------------------------


def health_index_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole refresh: scored area-year panel, written documents, returned summaries."""
    from areahealth.plans import refresh

    scored = materialize(refresh.refresh(spark, root), "refresh")
    refresh.publish(scored, out_dir or output_dir(spark, "published"))
    return refresh.summaries(scored).select(
        "codmun", "ano", "nome", "uf", "regiao", "populacao",
        *INDICATOR_NAMES, "flag_mal_definidos",
        "sub_desfechos", "sub_acesso", "sub_qualidade", "icvs", "icvs_quintil", "cluster",
    )


def indicator_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """The wide panel with metadata, as the refresh builds it."""
    from areahealth.plans import refresh

    return refresh.build_panel(spark, root, refresh.RefreshOptions())


def panel_borrowed_population(spark: SparkSession, root: str, snapshot_year: int = SNAPSHOT_YEAR) -> DataFrame:
    """The indicator panel of every year with events, also of those whose population table isn't out yet.

    ``ano_populacao`` is the year of the population table in use; borrowed ones are also logged.
    """
    from areahealth.plans import refresh

    years = refresh.event_years(spark, root)
    wide = refresh.build_panel(spark, root, refresh.RefreshOptions(years=tuple(years), snapshot_year=snapshot_year))
    tables = population.year_tables(landing.read_source(spark, root, landing.POPULATION), landing.read_source(spark, root, landing.CENSUS))
    used = population.tables_for_years(tables, years).withColumnRenamed("fonte", "ano_populacao")
    return wide.join(F.broadcast(used), "ano").select(
        "codmun", "ano", "ano_populacao", "populacao", "tmi", "rmm", "apvp_taxa", "mort_prematura_dcnt", "proporcao_obitos_evitaveis", "leitos_sus_inv",
        "medicos_inv", "taxa_icsap", "taxa_cesareas_sus", "prenatal_inadequado", "internacao_dm", "obitos_sem_assistencia",
    )


def smooth_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The five smoothed rates of every panel row, from one fit of all five per-state priors."""
    from areahealth.functions.catalog import SMOOTHED_INDICATORS
    from areahealth.operators import smoothing
    from areahealth.plans import refresh

    panel_df = refresh.build_panel(spark, root, refresh.RefreshOptions())
    rates = [s[0] for s in SMOOTHED_INDICATORS]
    smoothed = smoothing.smooth_indicators(panel_df, SMOOTHED_INDICATORS, group="uf")
    return smoothed.select("codmun", "ano", "uf", *[c for r in rates for c in (r, f"{r}_suavizado")])


def indicator_details(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year indicator rows of every area, labelled and formatted for the area profile."""
    from areahealth.operators import explore
    from areahealth.plans import refresh

    opts = refresh.RefreshOptions()
    panel_df = materialize(refresh.build_panel(spark, root, opts), "panel")
    smoothed = refresh.normalise_panel(panel_df, opts)
    long = panel.indicators_long(panel.latest_slice(smoothed))
    return explore.indicator_details(long).select(
        "codmun", "ano", "ordem", "indicador", "nome_indicador", "subindice",
        "valor", "valor_suavizado", "valor_texto", "suavizado_texto", "percentil",
    )


def kmeans_typology(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year k-means typology (six types, best of ten starts, seed 42) of the scored areas."""
    from areahealth.plans import refresh

    opts = refresh.RefreshOptions()
    labelled = refresh.cluster_latest(refresh.scored_panel(spark, root, opts), opts)
    return panel.latest_slice(labelled).select(
        "codmun", "ano", "populacao", "sub_desfechos", "sub_acesso", "sub_qualidade", "icvs", "cluster"
    )


def export_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one profile document per area of the latest year and return them as read back."""
    from areahealth.plans import refresh

    paths = refresh.publish(health_index_refresh_scored(spark, root), out_dir or output_dir(spark, "published"))
    return spark.read.json(paths["profiles"])


def health_index_refresh_scored(spark: SparkSession, root: str) -> DataFrame:
    """The scored panel of a full refresh, written once to the shared folder and read back."""
    from areahealth.plans import refresh

    return materialize(refresh.refresh(spark, root), "refresh")


def published_lookup(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Publish, read the snapshot and profiles back, and look up one area's summary.

    Without ``code`` the smallest published code is looked up.
    """
    from areahealth.plans import refresh
    from areahealth.sinks import published

    paths = refresh.publish(health_index_refresh_scored(spark, root), output_dir(spark, "published"))
    return published.lookup(spark, paths["snapshot"], paths["profiles"], code)


def index_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten most vulnerable areas of the latest year by composite, nationally and per state."""
    from areahealth.operators import explore
    from areahealth.plans import refresh

    scored = refresh.scored_panel(spark, root, refresh.RefreshOptions())
    return explore.top_vulnerable(panel.latest_slice(scored), "icvs")
