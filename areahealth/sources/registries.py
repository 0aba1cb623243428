"""Scans of the death, birth, admission and facility registries.

Each scan reads the landed Parquet of one registry, matches raw column names
without regard to case, derives the codes the index needs (area, cause
category, decoded age) and returns one row per raw row: exact copies,
resubmissions and continuation forms are all kept, as the registries count
them. State and year filters are plain predicates, so Spark prunes partitions
or pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areahealth.functions.catalog import DIABETES_CODES, SENSITIVE_ADMISSION_CODES
from areahealth.functions.codes import area_code, decode_age, icd_category, in_list, lenient_number
from areahealth.sources import landing

DEATH_COLUMNS = {
    "numerodo": ("NUMERODO", "string"),
    "codmunres": ("CODMUNRES", "string"),
    "ano": ("ano", "int"),
    "uf": ("uf", "string"),
    "dtobito": ("DTOBITO", "string"),
    "idade_raw": ("IDADE", "string"),
    "sexo": ("SEXO", "string"),
    "causabas": ("CAUSABAS", "string"),
    "assistmed": ("ASSISTMED", "string"),
}

BIRTH_COLUMNS = {
    "numerodn": ("NUMERODN", "string"),
    "codmunres": ("CODMUNRES", "string"),
    "ano": ("ano", "int"),
    "uf": ("uf", "string"),
    "dtnasc": ("DTNASC", "string"),
    "consultas": ("CONSULTAS", "string"),
    "parto": ("PARTO", "string"),
    "gestacao": ("GESTACAO", "string"),
}

ADMISSION_COLUMNS = {
    "n_aih": ("N_AIH", "string"),
    "codmunres": ("MUNIC_RES", "string"),
    "ano": ("ano", "int"),
    "mes": ("mes", "int"),
    "uf": ("uf", "string"),
    "diag_princ": ("DIAG_PRINC", "string"),
    "val_tot": ("VAL_TOT", "string"),
    "dias": ("QT_DIARIAS", "string"),
}

# Facility files name the same fields differently across years; the first alias in a file wins.
AREA_CODE_ALIASES = ("CODUFMUN", "MUNCODIG", "CO_MUNICIO")
BED_COUNT_ALIASES = ("QT_SUS", "QT_EXIST")
OCCUPATION_ALIASES = ("CBO", "CBO_OCUPA", "CO_CBO")
BED_ALIASES = {"__code": AREA_CODE_ALIASES, "__beds": BED_COUNT_ALIASES}
STAFF_ALIASES = {"__code": AREA_CODE_ALIASES, "__occupation": OCCUPATION_ALIASES}
# Occupation codes of physicians start with this prefix.
PHYSICIAN_PREFIX = "225"


def _filter(df: DataFrame, ufs: Iterable[str] | None, years: Iterable[int] | None, months: Iterable[int] | None = None) -> DataFrame:
    if ufs is not None:
        df = df.where(F.col("uf").isin(list(ufs)))
    if years is not None:
        df = df.where(F.col("ano").isin([int(y) for y in years]))
    if months is not None:
        df = df.where(F.col("mes").isin([int(m) for m in months]))
    return df


def deaths(raw: DataFrame) -> DataFrame:
    """Conformed death certificates with area, decoded age and cause category.

    ``idade_anos`` decodes the three-digit age code; ``cid3`` is the
    upper-cased first three characters of the underlying cause, untrimmed.
    """
    df = landing.conform(raw, DEATH_COLUMNS)
    return df.select(
        "numerodo",
        area_code("codmunres").alias("codmunres"),
        "ano",
        "uf",
        "dtobito",
        "idade_raw",
        decode_age("idade_raw").alias("idade_anos"),
        "sexo",
        "causabas",
        icd_category("causabas").alias("cid3"),
        "assistmed",
    )


def births(raw: DataFrame, inadequate_visits: Iterable[str] = ("1", "2")) -> DataFrame:
    """Conformed live births with the caesarean and inadequate-prenatal flags.

    Codes are compared as exact text: a null, ``9`` or padded value is no match.
    """
    df = landing.conform(raw, BIRTH_COLUMNS)
    return df.select(
        "numerodn",
        area_code("codmunres").alias("codmunres"),
        "ano",
        "uf",
        "dtnasc",
        "consultas",
        "parto",
        "gestacao",
        F.coalesce(F.col("parto") == "2", F.lit(False)).alias("cesarea"),
        F.coalesce(F.col("consultas").isin(list(inadequate_visits)), F.lit(False)).alias("prenatal_inadequado"),
    )


def admissions(raw: DataFrame, sensitive_codes: Iterable[str] = SENSITIVE_ADMISSION_CODES) -> DataFrame:
    """Conformed admission forms with the sensitive-condition and diabetes flags."""
    df = landing.conform(raw, ADMISSION_COLUMNS)
    coded = df.select(
        "n_aih",
        area_code("codmunres").alias("codmunres"),
        "ano",
        "mes",
        "uf",
        icd_category("diag_princ").alias("cid3"),
        "val_tot",
        "dias",
    )
    return coded.withColumns(
        {
            "icsap": F.coalesce(in_list("cid3", sensitive_codes), F.lit(False)),
            "diabetes": F.coalesce(in_list("cid3", DIABETES_CODES), F.lit(False)),
        }
    )


def scan_deaths(spark: SparkSession, root: str, ufs=None, years=None) -> DataFrame:
    return deaths(_filter(landing.read_source(spark, root, landing.DEATHS), ufs, years))


def scan_births(spark: SparkSession, root: str, ufs=None, years=None) -> DataFrame:
    return births(_filter(landing.read_source(spark, root, landing.BIRTHS), ufs, years))


def scan_admissions(spark: SparkSession, root: str, ufs=None, years=None) -> DataFrame:
    return admissions(_filter(landing.read_source(spark, root, landing.ADMISSIONS), ufs, years))


def _scan_facility(spark, root, source, aliases, ufs, years, months) -> DataFrame:
    partitions = {"uf": ufs, "ano": years, "mes": months}
    wanted = {name: list(values) for name, values in partitions.items() if values is not None}
    return _filter(landing.read_aliased(spark, root, source, aliases, wanted), ufs, years, months)


def _facility_keys() -> list[Column]:
    return [
        area_code("__code").alias("codmun"),
        F.col("ano").cast("int").alias("ano"),
        F.col("mes").cast("int").alias("mes"),
        F.col("uf").cast("string").alias("uf"),
    ]


def scan_beds(spark: SparkSession, root: str, ufs=None, years=None, months=(12,)) -> DataFrame:
    """``(codmun, ano, mes, uf, leitos_sus)`` of the chosen snapshot months (December by default).

    A file's bed count is the first of ``QT_SUS`` and ``QT_EXIST`` that it has,
    read as a number truncated toward zero; bad text counts 0. A null ``QT_SUS``
    means 0 public beds, never the existing-bed count.
    """
    raw = _scan_facility(spark, root, landing.BEDS, BED_ALIASES, ufs, years, months)
    count = F.coalesce(lenient_number("__beds").cast("long").cast("double"), F.lit(0.0))
    return raw.select(*_facility_keys(), count.alias("leitos_sus"))


def scan_professionals(spark: SparkSession, root: str, ufs=None, years=None, months=(12,)) -> DataFrame:
    """``(codmun, ano, mes, uf, prof_id, cbo)`` of the chosen snapshot months (December by default)."""
    raw = _scan_facility(spark, root, landing.STAFF, STAFF_ALIASES, ufs, years, months)
    person = F.col("PROF_ID") if "prof_id" in [c.lower() for c in raw.columns] else F.lit(None)
    return raw.select(
        *_facility_keys(), person.cast("string").alias("prof_id"), F.col("__occupation").cast("string").alias("cbo")
    )


def is_physician(cbo: str = "cbo"):
    """Occupation code starts with the physician prefix, untrimmed; null is false."""
    return F.coalesce(F.col(cbo).startswith(PHYSICIAN_PREFIX), F.lit(False))
