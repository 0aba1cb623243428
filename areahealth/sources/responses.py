"""Office data as it arrives: JSON responses instead of Parquet tables.

Each reader gives the columns of the Parquet form, so everything after it is the
same. A response is one JSON document and is parsed by one task; folders such as
``ano=2021`` or ``uf=SC`` say what was asked for. Broken JSON stops the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFICE_FIELDS = ("NC", "NN", "MN", "V", "D1C", "D1N", "D2C", "D3N")

REGION = "struct<id: long, sigla: string, nome: string>"
STATE = f"struct<id: long, sigla: string, nome: string, regiao: {REGION}>"
LOCALITY = f"id long, nome string, microrregiao struct<id: long, nome: string, mesorregiao: struct<id: long, nome: string, UF: {STATE}>>"

# Coordinates stay JSON text, as their depth follows the geometry's type.
FEATURES = """features array<struct<
    properties: struct<codarea: string, CD_MUN: string, cod: string, id: string>,
    geometry: struct<type: string, coordinates: string>>>"""


def office_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of population responses with their position; the first, 0, holds titles.

    The year is that of the response's ``ano=`` folder, else the one in the row.
    """
    responses = spark.read.text(path, wholetext=True)
    row = ", ".join(f"{name}: string" for name in OFFICE_FIELDS)
    parsed = F.from_json("value", f"array<struct<{row}>>", {"mode": "FAILFAST"})
    year = F.col("ano") if "ano" in responses.columns else F.col("row.D2C").try_cast("int")
    return responses.select("*", F.posexplode(parsed).alias("ordem", "row")).select(year.alias("ano"), "ordem", "row.*")


def localities(spark: SparkSession, path: str) -> DataFrame:
    """Nested locality records, one row each."""
    return spark.read.schema(LOCALITY).json(path, multiLine=True, mode="FAILFAST")


def boundary_collections(spark: SparkSession, path: str) -> DataFrame:
    """The features of GeoJSON collections; the state is that of the ``uf=`` folder."""
    collections = spark.read.schema(FEATURES).json(path, multiLine=True, mode="FAILFAST")
    state = F.col("uf") if "uf" in collections.columns else F.lit(None).cast("string")
    return collections.select(state.alias("uf"), F.explode("features").alias("f")).select(
        "f.properties.*", "uf", F.col("f.geometry.type").alias("geometry_type"), F.col("f.geometry.coordinates").alias("coordinates")
    )
