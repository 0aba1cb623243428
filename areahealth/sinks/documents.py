"""Published documents: snapshot, per-area profiles, score series and boundaries.

Each document is built as a DataFrame of nested columns and written by
Spark. The snapshot and series are single documents by design (the atlas
loads them whole); their size is bounded by the number of areas, states and
years, not by the event volume. Profiles are one document per area and are
written as JSON Lines by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areahealth.operators.explore import BY_REGION, BY_STATE, NATIONAL
from areahealth.operators.panel import latest_slice

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _point(mean: str) -> F.Column:
    return F.struct(
        F.col("ano").cast("int").alias("ano"),
        F.col("media_indice").cast("double").alias(mean),
        F.col("n_municipios").cast("long").alias("n_municipios"),
    )


def series_document(rollup: DataFrame, mean: str = "media_indice") -> DataFrame:
    """One row: national points and per-state and per-region maps of year-ordered points.

    ``rollup`` is the output of ``series_rollup``; ``mean`` names each point's mean
    score in the document. Arrays are sorted by year
    and map entries by key, so the document is the same on every run.
    """
    arrays = rollup.groupBy("nivel", "grupo").agg(F.array_sort(F.collect_list(_point(mean))).alias("pontos"))

    def grouped(level: str) -> F.Column:
        entry = F.when(F.col("nivel") == level, F.struct(F.col("grupo").alias("k"), F.col("pontos").alias("v")))
        return F.map_from_entries(F.array_sort(F.collect_list(entry)))

    return arrays.agg(
        F.coalesce(
            F.first(F.when(F.col("nivel") == NATIONAL, F.col("pontos")), ignorenulls=True),
            F.array().cast(f"array<struct<ano:int,{mean}:double,n_municipios:bigint>>"),
        ).alias("nacional"),
        grouped(BY_STATE).alias("por_uf"),
        grouped(BY_REGION).alias("por_regiao"),
    )


def snapshot_document(scored: DataFrame, names: DataFrame, fields: list[str], key: str = "codmun") -> DataFrame:
    """One row: latest year, sorted available years and a map of area code to summary.

    ``names`` gives ``(codmun, nome)`` (one name per code is kept); an area
    without a name is labelled ``Município <code>``.
    """
    one_name = names.groupBy(key).agg(F.min("nome").alias("nome"))
    latest = latest_slice(scored).drop("nome").join(one_name, key, "left")
    nome = F.coalesce(F.col("nome"), F.concat(F.lit("Município "), F.col(key)))
    summary = F.struct(nome.alias("nome"), *[F.col(f) for f in fields])
    entries = latest.agg(
        F.max("ano").cast("int").alias("ano"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), summary.alias("v"))))).alias("municipios"),
    )
    years = scored.agg(F.array_sort(F.collect_set(F.col("ano").cast("int"))).alias("anos"))
    return entries.select("ano", years.select("anos").scalar().alias("anos"), "municipios")


def write_document(doc: DataFrame, path: str) -> DataFrame:
    """Write a one-row document as a single JSON file in ``path``, a new folder.

    The content is deterministic (sorted years, arrays and map keys), so a
    rerun after a stop writes the same document. Returns the document as
    read back from ``path``.
    """
    doc.coalesce(1).write.options(**JSON_OPTIONS).json(path)
    return doc.sparkSession.read.schema(doc.schema).json(path)


def write_profiles(profiles: DataFrame, path: str, by_area: bool = False) -> None:
    """Write one JSON document per area: JSON Lines, or one folder per area on request."""
    writer = profiles.write.options(**JSON_OPTIONS)
    if by_area:
        writer = writer.partitionBy("codmun")
    writer.json(path)


def profile_documents(scored: DataFrame, indicators_long: DataFrame, summary_fields: list[str], history_fields: list[str], key: str = "codmun") -> DataFrame:
    """One profile per area present in the latest year.

    ``info`` is the latest summary, ``icvs_historico`` the year-ordered
    scores and ``indicadores`` the latest year's indicators with raw and
    smoothed values. History and indicators are grouped per area and
    joined to the latest slice; no per-area query is issued.
    """
    latest = latest_slice(scored)
    info = latest.select(key, F.struct(*[F.col(f) for f in summary_fields]).alias("info"))
    hist = scored.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("ano").cast("int").alias("ano"), *[F.col(f) for f in history_fields]))).alias("icvs_historico")
    )
    ind = (
        indicators_long.join(latest.select(key, "ano"), [key, "ano"], "left_semi")
        .groupBy(key)
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("ordem").cast("int").alias("ordem"),
                        F.col("ano").cast("int").alias("ano"),
                        "indicador",
                        "valor",
                        "valor_suavizado",
                    )
                )
            ).alias("__ind")
        )
        .select(key, F.transform("__ind", lambda e: e.dropFields("ordem")).alias("indicadores"))
    )
    return info.join(hist, key, "left").join(ind, key, "left")


def geojson_lines(features: DataFrame, properties: list[str], keep: list[str] | None = None) -> DataFrame:
    """One GeoJSON Feature per line as text; Polygon depth is restored from the type.

    ``keep`` names columns carried beside the text (for partitioned writes).
    """
    geometry = F.when(
        F.col("geometry_type").isNull(), F.lit(None)
    ).otherwise(
        F.struct(
            F.col("geometry_type").alias("type"),
            F.when(F.col("geometry_type") == "Polygon", F.to_json(F.col("coordinates")[0])).otherwise(
                F.to_json(F.col("coordinates"))
            ).alias("coordinates"),
        )
    )
    props = F.struct(*[F.col(p) for p in properties])
    text = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(props, {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        F.when(
            F.col("geometry_type").isNull() | F.col("coordinates").isNull(), F.lit("null")
        ).otherwise(
            F.concat(F.lit('{"type":"'), F.col("geometry_type"), F.lit('","coordinates":'), geometry["coordinates"], F.lit("}"))
        ),
        F.lit("}"),
    )
    return features.select(text.alias("value"), *(keep or []))


def write_geojson_lines(features: DataFrame, path: str, properties: list[str], partition_by: list[str] | None = None) -> None:
    """Write features as newline-delimited GeoJSON text to a new folder.

    With ``partition_by`` (for example the state) each value gets its own
    sub-folder, so a map page loads only its state's features.
    """
    lines = geojson_lines(features, properties, partition_by)
    writer = lines.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
