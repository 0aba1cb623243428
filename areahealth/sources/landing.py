"""Reading landed registry files.

A landing folder holds one Parquet dataset per source, named
``<root>/<source>.parquet`` (a file, or a folder of files, optionally
partitioned as ``ano=/uf=[/mes=]``). Files are read by Spark's own scan, so
partition filters, pushed predicates and column pruning all apply. Population
tables, localities and boundaries may be there as the office's JSON responses
instead, in ``<root>/<source>.json``.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areahealth.sources import responses

log = logging.getLogger(__name__)

DEATHS = "death_records"
BIRTHS = "birth_records"
ADMISSIONS = "admission_records"
BEDS = "bed_records"
STAFF = "staff_records"
POPULATION = "population_estimates"
CENSUS = "census_counts"
LOCALITIES = "localities"
BOUNDARIES = "boundaries"

JSON_READERS = {
    POPULATION: responses.office_rows,
    CENSUS: responses.office_rows,
    LOCALITIES: responses.localities,
    BOUNDARIES: responses.boundary_collections,
}


def source_path(root: str, source: str) -> str:
    return f"{root.rstrip('/')}/{source}.parquet"


def read_source(spark: SparkSession, root: str, source: str, without: Iterable[str] = ()) -> DataFrame:
    """The whole dataset of one source, leaving out the files named in ``without``.

    Files are listed anew on every call, so those that land meanwhile count. The
    columns of all files are merged; a file without a column has nulls there. A
    damaged file stops the read: ``unreadable_files`` names those to leave out.
    A source without Parquet is read from its JSON responses, if it has that form.
    """
    path = source_path(root, source)
    without = list(without)
    merged = spark.read.option("mergeSchema", "true")
    if not without:
        try:
            return merged.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND" or source not in JSON_READERS:
                raise
        return JSON_READERS[source](spark, f"{root.rstrip('/')}/{source}.json")
    schema = merged.option("ignoreCorruptFiles", "true").parquet(path).schema
    return spark.read.schema(schema).parquet(path).where(~F.col("_metadata.file_path").isin(without))


def conform(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Select raw columns regardless of case, rename and cast them.

    ``columns`` maps an output name to ``(raw name, Spark type)``. A raw
    column absent from the file becomes a typed null column, so later stages
    see one fixed schema.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for name, (raw, dtype) in columns.items():
        src = present.get(raw.lower())
        col = F.col(f"`{src}`").cast(dtype) if src is not None else F.lit(None).cast(dtype)
        out.append(col.alias(name))
    return df.select(*out)


_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _inspect(batches: Iterator[pd.DataFrame], read_rows: bool) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    for batch in batches:
        rows = []
        for path in batch["path"]:
            try:
                # Spark leaves letters such as é as they are; a URI has them encoded
                uri = quote(path.replace("s3a://", "s3://", 1), safe=string.punctuation)
                filesystem, inner = pafs.FileSystem.from_uri(uri)
                with filesystem.open_input_file(inner) as handle:
                    file = pq.ParquetFile(handle)
                    for _ in file.iter_batches() if read_rows else ():
                        pass
                    rows.append((path, [c.lower() for c in file.schema_arrow.names], None))
            except Exception as exc:  # any unreadable file is reported, not raised
                rows.append((path, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["path", "columns", "error"])


def inspect_files(spark: SparkSession, root: str, source: str, read_rows: bool = False, partitions: dict[str, list] | None = None) -> DataFrame:
    """One row per data file of a source: its lower-case column names, or why it cannot be read.

    Files are opened in executor tasks, so the work spreads over the cluster.
    Only footers are read, unless ``read_rows`` asks for every row, a batch at a
    time. ``partitions`` lists wanted values of folder columns such as ``ano``;
    those that the folders do not carry are passed over.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(source_path(root, source))
    for name, wanted in (partitions or {}).items():
        if name in files.columns:
            files = files.where(F.col(name).isin(wanted))
    paths = files.select(F.col("_metadata.file_path").alias("path"))
    return paths.mapInPandas(lambda batches: _inspect(batches, read_rows), _FILE_SCHEMA)


def unreadable_files(spark: SparkSession, root: str, source: str) -> DataFrame:
    """``(path, error)`` for every file of a source with a damaged footer or damaged rows."""
    files = inspect_files(spark, root, source, read_rows=True)
    return files.where(F.col("error").isNotNull()).select("path", "error")


def file_layouts(spark: SparkSession, root: str, source: str, aliases: dict[str, Iterable[str]], partitions: dict[str, list] | None = None) -> DataFrame:
    """One row per data file: ``path``, the column it has for each alias, and why it is unusable.

    ``aliases`` maps an added column to its candidate names, regardless of case; a
    file uses the first one that it has. ``error`` is null for a usable file; else
    it says that the file cannot be read or which column it lacks.
    """
    files = inspect_files(spark, root, source, partitions=partitions)
    first = {name: F.get(F.filter(F.array(*[F.lit(c.lower()) for c in candidates]), lambda c: F.array_contains("columns", c)), F.lit(0)) for name, candidates in aliases.items()}
    lacks = [F.when(F.col(name).isNull(), F.lit(f"no column {' or '.join(candidates)}")) for name, candidates in aliases.items()]
    return files.withColumns(first).select("path", *aliases, F.coalesce("error", F.nullif(F.concat_ws("; ", *lacks), F.lit(""))).alias("error"))


def read_aliased(spark: SparkSession, root: str, source: str, aliases: dict[str, Iterable[str]], partitions: dict[str, list] | None = None) -> DataFrame:
    """A source with added columns that files name differently, from its usable files.

    Each file decides by itself, as ``file_layouts`` tells, whatever the other files
    have. Unusable files are skipped with a warning; if none is usable, that is an
    error. ``partitions`` narrows the files looked at, as in ``inspect_files``; rows
    of other files may be left out.
    """
    files = file_layouts(spark, root, source, aliases, partitions)
    # one row for each layout in use, however many files there are, and one for each unusable file
    skipped = F.when(F.col("error").isNotNull(), F.col("path"))
    layouts = files.groupBy(*aliases, "error", skipped.alias("skipped")).count().collect()
    unusable = {r["skipped"]: r["error"] for r in layouts if r["error"] is not None}
    for path, error in unusable.items():
        log.warning("skipped %s: %s", path, error)
    layouts = [r for r in layouts if r["error"] is None]
    if unusable and not layouts:
        raise ValueError(f"no usable {source} file: {unusable}")
    raw = read_source(spark, root, source, unusable)
    present = {c.lower(): f"`{c}`" for c in raw.columns}
    if not layouts:
        return raw.withColumns({name: F.lit(None).cast("string") for name in aliases})
    if len(layouts) == 1:
        return raw.withColumns({name: F.col(present[layouts[0][name]]) for name in aliases})
    chosen = files.where("error is null").select(F.col("path").alias("__path"), *[F.col(name).alias(f"__use_{name}") for name in aliases])
    rows = raw.withColumn("__path", F.col("_metadata.file_path")).join(chosen, "__path")
    values = {
        name: F.coalesce(*[F.when(F.col(f"__use_{name}") == c, F.col(present[c]).cast("string")) for c in sorted({r[name] for r in layouts})])
        for name in aliases
    }
    return rows.withColumns(values).drop("__path", *[f"__use_{name}" for name in aliases])
