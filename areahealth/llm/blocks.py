"""A corpus as blocks of documents, and what the whole corpus says about a block's keys.

A block is one row that holds some megabytes of texts. A key that a block has many times counts
once in its request, so even a key that a third of all documents share stays a row for each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areahealth.llm.words import chunks
from areahealth.session import scratch_path

#: Bytes of text in a block, about; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22
#: Keys in one partition of an exchange, about.
PART_KEYS = 1 << 20


def write_blocks(docs: DataFrame, name: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write rows that have a column `text` as blocks: `block`, and an array for each column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            whole = [pa.concat_arrays(column.chunks) for column in table.columns]
            rows = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for column in whole]
            return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65], pa.int64()), *rows], ["block", *table.column_names])

        for batch in batches:
            for part in chunks(batch):
                parts.append(part)
                size += part.column("text").nbytes + part.num_rows
                if size >= block_bytes:
                    yield block()
                    parts, size = [], 0
        if parts:
            yield block()

    schema = ", ".join(["block long", *(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in docs.schema)])
    return keep_by_block(docs.mapInArrow(run, schema), name)


def keep_by_block(rows: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write rows that have a column `block` to the shared folder and read them back.

    The files are bucketed by block, so that joins on it move neither texts nor answers. As a row
    holds megabytes, there are more buckets than a session's usual partitions.
    """
    spark = rows.sparkSession
    table, buckets = f"{name.replace('-', '_')}_{uuid.uuid4().hex}", 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.option("path", scratch_path(spark, name)).option("compression", compression).bucketBy(buckets, "block").saveAsTable(table)
    kept = spark.table(table)
    # the files stay in the shared folder; only their name in the session's catalogue goes
    spark.sql(f"DROP TABLE {table}")
    return kept


def each_block(blocks: DataFrame, work: Callable[[dict, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str, documents: tuple[str, ...]) -> DataFrame:
    """Apply a function to each block: it gets the row's other cells, as arrays, and the columns `documents` as rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cells = {c: batch.column(c)[i] for c in batch.schema.names}
                yield from work({c: x for c, x in cells.items() if c not in documents}, pa.RecordBatch.from_arrays([cells[c].values for c in documents], list(documents)))

    return blocks.mapInArrow(run, schema)


def corpus_totals(requests: DataFrame, *amounts: str) -> DataFrame:
    """Add to rows (block, key, amounts) the sums over all blocks with the same key, as `all_<amount>`."""
    same = Window.partitionBy("key")
    return requests.withColumns({f"all_{c}": F.sum(c).over(same) for c in amounts})


def numbers(cell: pa.Scalar | None, field: str | None = None) -> np.ndarray:
    """An array cell, or one field of an array of structs, as NumPy; null is empty."""
    values = cell.values if cell is not None and cell.is_valid else None
    if values is None:
        return np.zeros(0, dtype=np.int64)
    return (values.field(field) if field else values).to_numpy(zero_copy_only=False)


def pack(values: np.ndarray) -> bytes:
    """An array, compressed with its equal-ranked bytes side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def keyed(block: int, keys: np.ndarray, values: np.ndarray, bits: int) -> pa.RecordBatch:
    """A block's sorted keys with their values as packed rows, one for each range of keys by their leading bits."""
    edges = np.searchsorted((keys >> np.uint64(64 - bits)).astype(np.int64), np.arange((1 << bits) + 1))
    full = np.flatnonzero(np.diff(edges))
    packed = lambda x: pa.array([pack(x[edges[p] : edges[p + 1]]) for p in full], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(full), block)), pa.array(full, pa.int32()), packed(keys), packed(values)], ["block", "part", "keys", "values"])


def add_up(sent: DataFrame, kind: str, name: str, finish: Callable[[np.ndarray], np.ndarray] | None = None, summary: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Add up the values of type `kind` by key over the rows from `keyed`, and write each block's totals.

    There is a row for each `block` and range of keys, `part`: `totals`, after `finish`, in the order of the
    block's keys, and `first`, which marks each key for one of the blocks that sent it. With `summary`,
    rows without a block have what it makes of the totals of all keys in a range. The only copy of all
    this is bucketed by block, so `by_block` moves nothing.
    """

    def combine(table: pa.Table) -> pa.Table:
        values = [unpack(v, kind) for v in table.column("values").to_pylist()]
        keys = np.concatenate([unpack(k, "<u8") for k in table.column("keys").to_pylist()])
        _, example, places = np.unique(keys, return_index=True, return_inverse=True)
        both = np.concatenate(values)
        sums = np.bincount(places, both.real) + 1j * np.bincount(places, both.imag) if kind == "<c16" else np.bincount(places, both)
        sums = sums.astype(kind)
        told = finish(sums) if finish else sums
        first = np.zeros(len(keys), dtype=bool)
        first[example] = True
        ends = np.cumsum([0, *map(len, values)])
        part = table.column("part")[0].as_py()
        rows = [(b, part, pack(told[places[a:z]]), np.packbits(first[a:z]).tobytes()) for b, a, z in zip(table.column("block").to_pylist(), ends[:-1], ends[1:], strict=True)]
        if summary:
            rows.append((None, part, summary(sums).tobytes(), b""))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "part", "totals", "first"])

    found = sent.groupBy("part").applyInArrow(combine, "block long, part int, totals binary, first binary")
    return keep_by_block(found.repartition("block"), name, "none")


def by_block(totals: DataFrame, name: str) -> DataFrame:
    """The totals of each block in one row, as column `name`."""
    own = totals.filter("block is not null").groupBy("block")
    return own.agg(F.array_sort(F.collect_list(F.struct("part", "totals", "first"))).alias(name))


def answers(cell: pa.Scalar, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """A block's totals in the order of its keys, and which keys are marked for it."""
    parts = [(unpack(p["totals"], kind), p["first"]) for p in cell.as_py() or []]
    first = [np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(x)).astype(bool) for x, bits in parts]
    return np.concatenate([x for x, _ in parts] or [np.zeros(0, dtype=kind)]), np.concatenate(first or [np.zeros(0, dtype=bool)])
