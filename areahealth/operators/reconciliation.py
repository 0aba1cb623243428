"""Which event records reach the area-year panel, which are lost on the way, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areahealth.functions.codes import area_code

COUNTED = "contadas"
NO_CODE = "sem_codigo"
UNKNOWN_AREA = "municipio_ignorado"
NO_POPULATION = "sem_populacao"
CLASSES = (COUNTED, NO_CODE, UNKNOWN_AREA, NO_POPULATION)


def classify_reach(events: DataFrame, residence: str, spine: DataFrame) -> DataFrame:
    """The event rows with ``classe``: counted, or the reason why the panel has no row for them.

    A record counts if the spine has its residence area in its file year. Others have no residence
    code, an unknown area of a known state (a code that ends in 0000), or an area without population.
    """
    code = area_code(residence)
    known = spine.select(F.col("codmun").alias("__code"), F.col("ano").alias("__year"), F.lit(True).alias("__known")).distinct()
    rows = events.join(known, (code == F.col("__code")) & (F.col("ano") == F.col("__year")), "left")
    reason = F.when(F.col("__known"), COUNTED).when(code.isNull(), NO_CODE).when(code.endswith("0000"), UNKNOWN_AREA).otherwise(NO_POPULATION)
    return rows.withColumn("classe", reason).drop("__code", "__year", "__known")


def reconcile(classified: DataFrame) -> DataFrame:
    """Per file year and state: ``linhas``, a count for each class, and ``copias``.

    Copies are rows beyond the first of those that are equal in every column; they count in their
    class as well. Rows are compared by two hashes of all values and of which are null.
    """
    columns = [F.col(f"`{c}`") for c in classified.columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]) for seed in (1, 2)]
    alike = classified.groupBy("ano", "uf", "classe", hashes[0].alias("h1"), hashes[1].alias("h2")).agg(F.count(F.lit(1)).alias("n"))
    of = lambda name: F.coalesce(F.sum(F.when(F.col("classe") == name, F.col("n"))), F.lit(0)).alias(name)
    return alike.groupBy("ano", "uf").agg(F.sum("n").alias("linhas"), *map(of, CLASSES), F.sum(F.col("n") - 1).alias("copias"))
