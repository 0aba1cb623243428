"""Locality metadata and area boundaries.

Localities arrive as nested records (area, micro-region, meso-region, state,
region); any level may be missing. Boundaries arrive as one feature per area
with the coordinate array kept as JSON text, so Polygon and MultiPolygon
features share one column and are parsed by their declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.functions.catalog import UNKNOWN_REGION, UNKNOWN_STATE
from areahealth.functions.codes import area_code, region_of_state, state_of_code

POLYGON = "array<array<array<double>>>"
MULTIPOLYGON = "array<array<array<array<double>>>>"


def _state_path(localities: DataFrame) -> Column:
    """``microrregiao.mesorregiao.UF.sigla``; null when any level is missing.

    A second layout nests the same path under ``municipio``.
    """
    names = {f.name for f in localities.schema.fields}
    path = F.col("microrregiao.mesorregiao.UF.sigla") if "microrregiao" in names else F.lit(None)
    if "municipio" in names:
        path = F.coalesce(path, F.col("municipio.microrregiao.mesorregiao.UF.sigla"))
    return path.cast("string")


def locality_dimension(localities: DataFrame) -> DataFrame:
    """``(codmun, nome, uf, regiao)`` per locality row.

    The state comes from the nested path, else from the code's first two
    digits (``??`` when unknown); the region follows from the state.
    """
    code = area_code(F.col("id").cast("string"))
    uf = F.coalesce(_state_path(localities), state_of_code(code, UNKNOWN_STATE))
    return localities.select(
        code.alias("codmun"),
        F.col("nome").cast("string").alias("nome"),
        uf.alias("uf"),
    ).withColumn("regiao", region_of_state("uf", UNKNOWN_REGION))


def search_areas(dimension: DataFrame, query: str, limit: int = 15) -> DataFrame:
    """Areas whose lower-cased ``nome + " " + uf`` contains the query literally.

    Accents are kept (no folding). A query shorter than two characters after
    trimming matches nothing. The first ``limit`` matches by code are ranked;
    Spark plans this as a top-k, not a full sort.
    """
    q = (query or "").strip().lower()
    if len(q) < 2:
        return dimension.sparkSession.createDataFrame([], "rank int, codmun string, nome string, uf string")
    haystack = F.lower(F.concat_ws(" ", F.col("nome"), F.col("uf")))
    hits = dimension.where(haystack.contains(F.lit(q))).orderBy("codmun").limit(limit)
    return hits.select(
        F.row_number().over(_order_by_code()).cast("int").alias("rank"), "codmun", "nome", "uf"
    )


def _order_by_code():
    from pyspark.sql import Window

    return Window.orderBy("codmun")


def _round_half_away(x: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value, as the JSON text states it."""
    return F.round(x.cast("decimal(24,10)"), digits).cast("double")


def round_coordinates(coords: Column, digits: int = 4) -> Column:
    """Round every number of a MultiPolygon-depth coordinate array."""
    return F.transform(
        coords,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda pt: F.transform(pt, lambda v: _round_half_away(v, digits)))
        ),
    )


def feature_coordinates(geometry_type: Column, coordinates: Column) -> Column:
    """Coordinates at MultiPolygon depth: a Polygon is lifted one level; missing coordinates stay null."""
    return (
        F.when(coordinates.isNull(), F.lit(None).cast(MULTIPOLYGON))
        .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTIPOLYGON))
        .when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
        .otherwise(F.lit(None).cast(MULTIPOLYGON))
    )


def feature_code(*candidates: str) -> Column:
    """First non-null, non-empty candidate code, cut to six characters."""
    return area_code(F.coalesce(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in candidates]))


def boundary_features(boundaries: DataFrame, digits: int = 4) -> DataFrame:
    """One row per feature keyed by area code, coordinates rounded to ``digits`` decimals."""
    codes = [c for c in ("codarea", "CD_MUN", "cod", "id") if c.lower() in {x.lower() for x in boundaries.columns}]
    return boundaries.select(
        feature_code(*codes).alias("codmun"),
        F.col("uf"),
        F.col("geometry_type"),
        round_coordinates(feature_coordinates(F.col("geometry_type"), F.col("coordinates")), digits).alias("coordinates"),
    )


def state_bounds(features: DataFrame) -> DataFrame:
    """Bounding box per state over every point of its features with geometry.

    Points are flattened inside each row with array functions; only the
    per-state min and max are shuffled.
    """
    pts = F.filter(F.flatten(F.flatten(F.col("coordinates"))), lambda p: F.size(p) >= 2)
    per_feature = features.where(F.size(pts) > 0).select(
        "uf",
        F.array_min(F.transform(pts, lambda p: p[0])).alias("min_lon"),
        F.array_min(F.transform(pts, lambda p: p[1])).alias("min_lat"),
        F.array_max(F.transform(pts, lambda p: p[0])).alias("max_lon"),
        F.array_max(F.transform(pts, lambda p: p[1])).alias("max_lat"),
    )
    return per_feature.groupBy("uf").agg(
        F.min("min_lon").alias("min_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lon").alias("max_lon"),
        F.max("max_lat").alias("max_lat"),
    )


def parsed_features(boundaries: DataFrame) -> DataFrame:
    """Features with codes and unrounded MultiPolygon-depth coordinates."""
    codes = [c for c in ("codarea", "CD_MUN", "cod", "id") if c.lower() in {x.lower() for x in boundaries.columns}]
    return boundaries.select(
        feature_code(*codes).alias("codmun"),
        "uf",
        "geometry_type",
        feature_coordinates(F.col("geometry_type"), F.col("coordinates")).alias("coordinates"),
    )
