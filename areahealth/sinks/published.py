"""Reading published documents back.

The snapshot is one document holding a map from area code to summary; it is
exploded into one row per area. Profiles are JSON Lines, one per area.
Looking up an area is a filter on those rows, so the same code answers one
area or all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SUMMARY_SCHEMA = (
    "struct<nome:string,codmunicipio:string,uf:string,regiao:string,populacao:bigint,icvs:double,"
    "sub_desfechos:double,sub_acesso:double,sub_qualidade:double,icvs_quintil:int,cluster:int>"
)


def snapshot_schema(summary: str = SUMMARY_SCHEMA) -> str:
    return f"ano int, municipios map<string,{summary}>"


def snapshot_rows(spark: SparkSession, path: str, summary: str = SUMMARY_SCHEMA) -> DataFrame:
    """``(ano, codmun, <summary fields>)`` per area of a published snapshot.

    The document is read with its schema, so the area map stays a map
    instead of being inferred as a struct with one field per area.
    """
    doc = spark.read.schema(snapshot_schema(summary)).json(path)
    if "municipios" not in doc.columns:
        return spark.createDataFrame([], "ano int, codmun string")
    return doc.select(F.col("ano").cast("int").alias("ano"), F.explode("municipios").alias("codmun", "s")).select(
        "ano", "codmun", "s.*"
    )


def profile_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per published profile, keyed by the code of its summary."""
    prof = spark.read.json(path)
    return prof.select(F.col("info.codmunicipio").alias("codmun"), "info", "icvs_historico", "indicadores")


def lookup(spark: SparkSession, snapshot_path: str, profiles_path: str, code: str | None = None) -> DataFrame:
    """One area's snapshot summary beside the size of its published history.

    Without ``code`` the smallest published code is used.
    """
    snap = snapshot_rows(spark, snapshot_path)
    target = F.lit(code) if code is not None else snap.select(F.min("codmun")).scalar()
    row = snap.where(F.col("codmun") == target)
    prof = profile_rows(spark, profiles_path).where(F.col("codmun") == target).select(
        "codmun",
        F.size("icvs_historico").alias("anos_historico"),
        F.size("indicadores").alias("n_indicadores"),
    )
    return row.join(prof, "codmun", "left")
