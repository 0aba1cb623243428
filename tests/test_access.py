"""The nearest hospital area against all distances."""

import math
import random

from areahealth.operators import access


def kilometres(a, b):
    (lon, lat), (other_lon, other_lat) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_nearest_equals_all_distances(spark):
    """Made-up points: dense ones, a far island, both sides of the date line, a pole, and ties."""
    r = random.Random(5)
    points = {f"a{i:03}": (r.uniform(-60, -40), r.uniform(-30, 0)) for i in range(150)}
    points |= {"date": (179.9, 3.0), "pole": (12.0, 89.9), "island": (100.0, -40.0), "same": (-50.0, -10.0)}
    targets = {f"t{i:02}": (r.uniform(-60, -45), r.uniform(-20, 0)) for i in range(30)} | {"t98": (-179.9, 3.1), "t99": (-168.0, 89.8), "tie2": (-50.0, -11.0), "tie1": (-50.0, -11.0)}
    frame = lambda of: spark.createDataFrame([(k, *p) for k, p in of.items()], "codmun string, lon double, lat double")
    got = {x.codmun: (x.distance, x.target) for x in access.nearest(frame(points), frame(targets)).collect()}
    assert got.keys() == points.keys()
    for code, point in points.items():
        distance, target = min((kilometres(point, p), t) for t, p in targets.items())
        assert abs(got[code][0] - distance) < 1e-6 and got[code][1] == target
    assert got["date"][1] == "t98" and got["same"][1] == "tie1"
    assert access.nearest(frame(points), frame(targets).limit(0)).count() == 0


def test_distance_by_area(spark):
    """Made-up areas: one in two parts, one without coordinates, and a hospital area without a point."""
    square = lambda lon, lat: [[[[lon, lat], [lon + 2.0, lat], [lon + 2.0, lat + 2.0]]]]
    rows = [("000001", square(0.0, 0.0)), ("000001", square(4.0, 0.0)), ("000002", square(2.0, 2.0)), ("000003", None), ("000004", None), (None, square(0.0, 0.0))]
    features = spark.createDataFrame(rows, "codmun string, coordinates array<array<array<array<double>>>>")
    beds = spark.createDataFrame([("000002", 3.0), ("000004", 1.0), ("000001", 0.0), ("000009", 5.0)], "codmun string, leitos_sus double")
    got = {r.codmun: (r.distancia_hospital, r.hospital) for r in access.hospital_distance(features, beds).collect()}
    distance, hospital = got.pop("000001")
    assert hospital == "000002" and abs(distance - kilometres((3, 1), (3, 3))) < 1e-6
    assert got == {"000002": (0.0, "000002"), "000003": (None, None), "000004": (0.0, "000004")}
    alone = {r.hospital for r in access.hospital_distance(features, beds.where("codmun = '000004'")).collect()}
    assert alone == {None, "000004"}
