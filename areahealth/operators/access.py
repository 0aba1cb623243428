"""Distance from every area to the nearest area with public hospital beds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.session import materialize

EARTH_KM = 6371.0
#: Edge of the first search grid's cells, as a part of the sphere's radius (about 64 km).
FIRST_CELL = 0.01
WIDER = 4
#: Rounding of a distance, far below a millimetre.
TOLERANCE = 1e-12


def area_points(features: DataFrame) -> DataFrame:
    """``(codmun, lon, lat)``: the middle of each area's extent over all its features; null without coordinates."""
    points = F.filter(F.flatten(F.flatten("coordinates")), lambda p: F.size(p) >= 2)
    lons, lats = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
    extent = {"least_lon": F.array_min(lons), "most_lon": F.array_max(lons), "least_lat": F.array_min(lats), "most_lat": F.array_max(lats)}
    middle = lambda name: ((F.min(f"least_{name}") + F.max(f"most_{name}")) / 2).alias(name)
    return features.where("codmun is not null").withColumns(extent).groupBy("codmun").agg(middle("lon"), middle("lat"))


def arc(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """The angle between two points of a sphere, given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return 2 * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cell(lon: str, lat: str, edge: float) -> list[Column]:
    """The cell of a cubic grid around the sphere; it has no seam and no poles."""
    a, b = F.radians(lat), F.radians(lon)
    return [F.floor(x / edge) for x in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``(codmun, lon, lat)`` the nearest target: ``distance`` in km and ``target``, its code.

    The smallest code wins among equally near ones. Each point looks into its own cell of a grid and
    those around it, which hold every target within one cell's edge. Points that find none so near go
    on with a wider grid, so the join stays local wherever targets are dense. Without targets the
    result is empty.
    """
    left, edge, found = points.select("codmun", "lon", "lat"), FIRST_CELL, []
    targets = materialize(targets.select(F.col("codmun").alias("target"), F.col("lon").alias("t_lon"), F.col("lat").alias("t_lat")), "targets")
    if targets.isEmpty():
        return left.select("codmun", F.lit(None).cast("double").alias("distance"), F.lit(None).cast("string").alias("target")).limit(0)
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    names = ["x", "y", "z"]
    while True:
        cells = left.withColumns(dict(zip(names, _cell("lon", "lat", edge), strict=True)))
        for name in names:
            cells = cells.withColumn("step", F.explode(around)).withColumn(name, F.col(name) + F.col("step"))
        near = cells.join(targets.withColumns(dict(zip(names, _cell("t_lon", "t_lat", edge), strict=True))), names)
        best = near.groupBy("codmun").agg(F.min(F.struct(arc("lon", "lat", "t_lon", "t_lat").alias("arc"), "target")).alias("best"))
        # a cell's edge is a straight line through the sphere; everything nearer has been seen
        last = edge >= 2
        seen = math.pi if last else 2 * math.asin(edge / 2) - TOLERANCE
        best = materialize(left.join(best, "codmun", "left").withColumn("done", F.coalesce(F.col("best.arc") <= seen, F.lit(False))), "nearest")
        found.append(best.where("done"))
        left = best.where("not done").select("codmun", "lon", "lat")
        if last or left.isEmpty():
            break
        edge *= WIDER
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.select("codmun", (F.col("best.arc") * EARTH_KM).alias("distance"), F.col("best.target").alias("target"))


def hospital_distance(features: DataFrame, capacity: DataFrame) -> DataFrame:
    """``(codmun, distancia_hospital, hospital)`` for every area with a boundary feature.

    An area with public beds has itself, at 0. Others get the nearest such area by the middles of
    their extents; both columns are null where an area has no coordinates or no hospital area has.
    """
    points = materialize(area_points(features).join(capacity.where("leitos_sus > 0").select("codmun", F.lit(True).alias("has_beds")), "codmun", "left"), "area-points")
    located = points.where("lon is not null and lat is not null")
    near = nearest(located.where("has_beds is null"), located.where("has_beds"))
    own = F.col("has_beds").isNotNull()
    return points.join(near, "codmun", "left").select(
        "codmun", F.when(own, 0.0).otherwise(F.col("distance")).alias("distancia_hospital"), F.when(own, F.col("codmun")).otherwise(F.col("target")).alias("hospital")
    )
