"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. One hash per shingle picks a bucket and a value; a
sketch keeps, for each bucket, the least value as its leading-zero count and some mantissa bits.
Bands of registers bring likely pairs together, the collision-corrected estimate sorts them out,
and what is left is confirmed on the full sets.

Copies with equal sets are one node from the start. Links are then looked for in three rounds:
each document with one leader of its bands, with its best partner in another component, and at
last with every partner in another component. A pair inside one component needs no comparison,
so large groups of copies cost little, and no link between components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areahealth.llm.words import NOT_SPACE, chunks, find_words, mix, shingles
from areahealth.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

REGISTERS = 256
#: 32 bands of 4 registers: of all pairs with a similarity of 0.8, one in 20 million shares none.
BANDS, BAND = 32, 4
MANTISSA_BITS = 10
#: Chance that two different minima leave equal registers.
COLLISION = 0.17 / (1 << MANTISSA_BITS)
#: Estimates this far below the limit still get confirmed: four standard errors.
SLACK = 4 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Hash rounds over all buckets before the empty ones each take a hash of their own.
ROUNDS = 3
#: Rows of one bucket that are compared in one go; larger buckets are dealt out by pairs of blocks.
BLOCK_ROWS = 4096



NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(hashes: np.ndarray, owner: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of registers per document from its shingle hashes; `owner` ascends.

    A bucket that stays empty takes its value from the next round's hashes, which are the same for
    all documents, so registers agree as often as the sets are similar. Documents without shingles
    get zeros.
    """
    least = np.full((n_docs, REGISTERS), NEVER)
    filled = np.bincount(owner, minlength=n_docs) > 0
    bits = REGISTERS.bit_length() - 1
    open_ = filled.copy()
    for turn in range(ROUNDS):
        own = open_[owner]
        x = mix(hashes[own] + np.uint64(turn << 56))
        fresh = np.full((n_docs, REGISTERS), NEVER)
        np.minimum.at(fresh.reshape(-1), owner[own] * REGISTERS + (x >> np.uint64(64 - bits)).astype(np.int64), x << np.uint64(bits))
        least = np.where(least == NEVER, fresh, least)
        open_ = filled & (least == NEVER).any(axis=1)
    first = np.searchsorted(owner, np.arange(n_docs + 1))
    for doc in np.flatnonzero(open_):
        own = hashes[first[doc] : first[doc + 1]]
        gaps = np.flatnonzero(least[doc] == NEVER)
        least[doc, gaps] = [mix(own ^ seed).min() for seed in mix(gaps.astype(np.uint64) + np.uint64(1))]
    zeros = np.minimum(53 - np.frexp((least >> np.uint64(11)).astype(np.float64))[1], 62).astype(np.uint64)
    mantissa = least << (zeros + np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return np.where(filled[:, None], zeros << np.uint64(MANTISSA_BITS) | mantissa, 0).astype(np.uint16)


def estimate(equal: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less those that agree by chance."""
    return (equal / REGISTERS - COLLISION) / (1 - COLLISION)


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents' distinct shingle hashes of 48 bits, ascending, and whose they are."""
    hashes, first = shingles(find_words(texts, NOT_SPACE), width)
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    both = np.unique(owner << np.uint64(48) | hashes >> np.uint64(16))
    return both & np.uint64((1 << 48) - 1), (both >> np.uint64(48)).astype(np.int64)


def binary_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary cells holding `values[ends[i]:ends[i + 1]]`."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """For each (doc, text): the size of its set, two digests of the set, and the registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                n = part.num_rows
                hashes, owner = distinct_shingles(part.column("text"), width)
                registers = sketch(hashes, owner, n)
                ends = np.searchsorted(owner, np.arange(n + 1))
                digests = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k << 50)))])[ends]).view(np.int64) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(np.diff(ends), pa.int64()), *map(pa.array, digests), binary_rows(registers.reshape(-1), np.arange(n + 1) * REGISTERS)],
                    ["doc", "n_shingles", "digest_a", "digest_b", "registers"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, n_shingles long, digest_a long, digest_b long, registers binary")


def register_rows(cells: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)


def keys_of(registers: np.ndarray) -> np.ndarray:
    """One key for each band of each row; a band is BAND registers of 16 bits, read as one number."""
    bands = np.ascontiguousarray(registers[:, : BANDS * BAND]).view(np.uint64)
    return mix(mix(bands) + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)


def shared_sizes(sets: DataFrame) -> DataFrame:
    """For each document, how many of its shingles occur in another one of `sets` too (`n_shared`).

    No link can rest on more than these, which rules out heavily edited copies one by one instead of
    pair by pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                cells = [np.frombuffer(s.as_buffer(), dtype=np.int64) for s in part.column("shingles")]
                docs = part.column("doc").take(pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), docs], ["shingle", "doc"])

    each = sets.mapInArrow(run, f"shingle long, doc {sets.schema['doc'].dataType.simpleString()}")
    own = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc").alias("doc")).filter("n = 1").groupBy("doc").agg(F.count("*").alias("n_own"))
    return sets.select("doc", (F.octet_length("shingles") / 8).alias("n")).join(own, "doc", "left").select("doc", (F.col("n") - F.coalesce("n_own", F.lit(0))).cast("long").alias("n_shared"))


def band_keys(nodes: DataFrame) -> DataFrame:
    """One row (key, doc) for each band of a node's registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = keys_of(register_rows(batch.column("registers")))
                docs = batch.column("doc").take(pa.array(np.repeat(np.arange(len(keys)), keys.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), docs], ["key", "doc"])

    return nodes.select("doc", "registers").mapInArrow(run, f"key long, doc {nodes.schema['doc'].dataType.simpleString()}")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    kind = pairs.schema["a"].dataType.simpleString()
    rows = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
    size_x, size_y = F.octet_length("x"), F.octet_length("y")
    rows = rows.filter(100 * F.least(size_x, size_y) >= percent * F.greatest(size_x, size_y)).select("a", "b", "x", "y")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (a, b) as rows (doc, component), without their roots.

    Large and small stars alternate: each node's neighbours are tied to its least neighbour until
    every component is one star around its least node. Each round is written to the shared folder.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        centre = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m"))
        edges = materialize(small.filter("u != v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            return edges.select(F.col("u").alias("doc"), F.col("v").alias("component"))
        before = now


def partners(members: DataFrame, nodes: DataFrame, found: DataFrame, percent: int, best: bool) -> DataFrame:
    """Likely pairs (a, b) that share a band but no component yet.

    With `best`, one partner for each document outside its band's largest component; else all whose
    estimate comes near the limit. Pairs are compared inside a task and only likely ones leave it.
    """
    placed = members.select("key", "doc").join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    rows = placed.join(mixed.select("key", blocks.alias("blocks")), "key").join(nodes.select("doc", "n_shingles", "n_shared", "registers"), "doc")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    rows = rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc", "component", "n_shingles", "n_shared", "registers")
    kind = members.schema["doc"].dataType.simpleString()
    limit = percent / 100 - SLACK

    def compare(component: np.ndarray, size: np.ndarray, shared: np.ndarray, registers: np.ndarray, block: np.ndarray, across: bool, band: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Places and estimates of the likely pairs in one group."""
        values, counts = np.unique(component, return_counts=True)
        outside = np.flatnonzero(component != values[np.argmax(counts)])
        step = max(1, (1 << 16) // len(component))
        for at in range(0, len(outside), step):
            rows = outside[at : at + step]
            score = estimate((registers[rows, None, :] == registers[None]).sum(axis=2))
            never = component[rows, None] == component[None]
            most = np.minimum(shared[rows, None], shared[None])
            never |= 100 * most < percent * (size[rows, None] + size[None] - most)
            if across:
                never |= block[rows, None] == block[None]
            score[never] = -1
            if best:
                partner = score.argmax(axis=1)
                top = score[np.arange(len(rows)), partner]
                yield rows[top >= limit], partner[top >= limit], top[top >= limit]
            else:
                x, y = np.nonzero(score >= limit)
                # a pair that shares several bands comes from the first of them
                bands = np.ascontiguousarray(registers[:, : BANDS * BAND]).view(np.uint64)
                once = (bands[rows[x]] == bands[y]).argmax(axis=1) == band
                yield rows[x][once], y[once], score[x, y][once]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # groups come sorted; the last one of a batch may go on in the next
        rest = None
        for batch in _with_end(batches):
            group = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if group is None or not group.num_rows:
                continue
            names = [group.column(c).to_numpy() for c in ("key", "i", "j")]
            edges = np.flatnonzero(np.any([np.diff(x) != 0 for x in names], axis=0)) + 1
            edges = np.concatenate([[0], edges, [group.num_rows] if batch is None else []]).astype(np.int64)
            rest = group.slice(edges[-1])
            component, block, size, shared = (group.column(c).to_numpy() for c in ("component", "block", "n_shingles", "n_shared"))
            registers = register_rows(group.column("registers"))
            bands = (keys_of(registers[edges[:-1]]) == names[0][edges[:-1], None]).argmax(axis=1)
            found = [(x + a, y + a, score) for a, z, band in zip(edges[:-1], edges[1:], bands, strict=True)
                     for x, y, score in compare(component[a:z], size[a:z], shared[a:z], registers[a:z], block[a:z], names[1][a] != names[2][a], band)]
            if found:
                x, y, score = map(np.concatenate, zip(*found, strict=True))
                docs = group.column("doc").combine_chunks()
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(x)), docs.take(pa.array(y)), pa.array(score)], ["a", "b", "score"])

    pairs = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(run, f"a {kind}, b {kind}, score double")
    if best:
        pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("score", "b")).alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The near-duplicate class of every document.

    Returns id, `n_shingles`, `component_id` (the least id that links lead to, its own included) and
    `kept` (true for that one), one row per input row. Two documents are linked if their shingle
    sets share `percent` of their union or more. Words are split at ASCII white space, with A-Z in
    lower case; fewer words than `width` are one shingle. Texts that are null or have no words are
    linked with nothing. Rows that share an id count as one document. Ids are integers; a row without
    one joins a class only by an equal set, and is kept with a null class if there is none.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    all_docs = materialize(sketches(texts, width), "sketches")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    nodes = all_docs.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("doc"), F.max("registers").alias("registers"))
    all_nodes = nodes = materialize(nodes, "nodes")
    keys = band_keys(nodes)
    shared = keys.groupBy("key").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = materialize(keys.join(shared.select("key", "leader"), "key"), "bands")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                hashes, owner = distinct_shingles(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("doc"), binary_rows(hashes, np.searchsorted(owner, np.arange(part.num_rows + 1)))], ["doc", "shingles"])

    wanted = texts.join(members.select("doc").distinct(), "doc", "left_semi")
    sets = materialize(wanted.mapInArrow(sets_of, f"doc {texts.schema['doc'].dataType.simpleString()}, shingles binary").dropDuplicates(["doc"]), "sets")

    # each document with the leader that it shares most bands with
    first = members.filter("doc != leader").groupBy("doc", "leader").count().groupBy("doc").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    found = components(confirm(first.select(F.col("leader").alias("a"), F.col("doc").alias("b")), sets, percent))
    nodes = materialize(nodes.join(shared_sizes(sets), "doc"), "candidates")
    for best in (True, False):
        more = confirm(partners(members, nodes, found, percent, best), sets, percent)
        found = components(found.select(F.col("doc").alias("a"), F.col("component").alias("b")).union(more))
    placed = all_nodes.join(found, "doc", "left").select(*same_set, F.coalesce("component", "doc").alias("component_id"))
    out = all_docs.select("doc", *same_set).join(placed, same_set, "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    kept = F.col("component_id").eqNullSafe(F.col("doc"))
    return out.select(F.col("doc").alias(id_col), "n_shingles", "component_id", kept.alias("kept"))
