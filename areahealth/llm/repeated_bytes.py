"""Remove every stretch of 50 bytes or more that an earlier document has too.

Suffixes of the texts are sorted, and equal neighbours are copies. Sorting all of them would move
each text fifty times, so four things keep the sort small:

- Of texts that are equal as a whole, only the earliest is looked into.
- Suffixes begin at anchors. Of all runs of `LEAD` bytes inside a 50-byte string, the one with the
  least hash is its anchor; equal strings have it at the same place. A text has one in about 18 bytes.
- Only suffixes whose leading bytes occur in two documents are sorted further. Each block of documents
  asks the corpus about its anchors, and sends the text around those that are shared.
- Equal suffixes of one block travel once, with the least and greatest document that has them.

Splitters taken from a sample deal the suffixes to buckets by their leading bytes. A bucket is sorted
eight bytes at a time, and only ties are looked at again. Suffixes with equal leading bytes are always
in one bucket, so no two equal strings lie across a boundary. Where very many documents share the
leading bytes, each 50-byte string is sent by itself and dealt by all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areahealth.llm.blocks import corpus_totals, each_block, keep_by_block, numbers, write_blocks
from areahealth.llm.words import _hashes, chunks, eights, gather, mix, text_buffer

#: Least bytes in a repeated string.
LENGTH = 50
#: Leading bytes of a suffix that decide where it is sorted.
LEAD = 16
#: Leading bytes that more documents share are dealt string by string.
HOT_DOCUMENTS = 10_000
#: Suffixes that are sorted together, about, and splitters at most.
BUCKET_ROWS = 1 << 15
MOST_SPLITTERS = 1 << 12
#: Parts of each range between splitters, at least: many suffixes can share their first eight bytes.
RANGE_PARTS = 16
#: Stands for a null id: greater than all others.
NO_ID = np.iinfo(np.int64).max


class Suffixes:
    """The anchors of a run of texts.

    `low` and `high` are the first and last start of the strings that share an anchor, `key` is a hash
    of its leading bytes, `lead` the first eight of them, and `doc` the document's place.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.offsets = text_buffer(texts)
        self.length = length
        starts = gather(self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0))
        if not len(starts):
            self.low = self.high = self.doc = starts
            self.key = self.lead = starts.astype(np.uint64)
            return
        word = eights(self.data)
        hashes = mix(word[: 1 - LEAD] * np.uint64(0x9E3779B97F4A7C15) + word[8 : len(word) - LEAD + 9])
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width, span = 1, length - LEAD + 1
        while width < span:  # least of ever longer runs, each from two shorter ones
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
        at = np.flatnonzero(new)
        self.low, self.high = starts[at], starts[np.append(at[1:], len(starts)) - 1]
        anchor = anchor[at]
        self.key, self.lead = hashes[anchor], word[anchor]
        self.doc = np.searchsorted(self.offsets, self.low, side="right") - 1

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("low", "high", "key", "lead", "doc"):
            setattr(self, name, getattr(self, name)[chosen])

    def split(self, hot: np.ndarray) -> np.ndarray:
        """Give each string of the hot anchors a row of its own; tells which rows those are."""
        count = np.where(hot, self.high - self.low + 1, 1)
        single = np.repeat(hot, count)
        low = np.where(single, gather(self.low, count), np.repeat(self.low, count))
        high = np.where(single, low, np.repeat(self.high, count))
        self.key, self.lead, self.doc = (np.repeat(x, count) for x in (self.key, self.lead, self.doc))
        self.low, self.high = low, high
        return single

    def names(self) -> np.ndarray:
        """A hash of the text around each anchor that its strings cover."""
        return _hashes(self.data, self.low, self.high + self.length, False) if len(self.data) else self.key


def sort_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers that are equal for equal strings of `length` bytes, by sorting on eight bytes at a time.

    Each round sorts only strings that tie with others on all bytes before.
    """
    word = eights(data)
    group = np.zeros(len(starts), dtype=np.int64)
    tied = np.arange(len(starts))
    for depth in [*range(0, length - 8, 8), length - 8]:
        value = word[starts[tied] + depth]
        order = np.lexsort((value, group[tied]))
        tied, value = tied[order], value[order]
        before = group[tied]
        at = np.flatnonzero(np.concatenate([[True], (np.diff(before) != 0) | (value[1:] != value[:-1])])[: len(tied)])
        size = np.diff(np.append(at, len(tied)))
        # a group's number is the place of its first member, which no other group can have
        group[tied] = np.repeat(tied[at], size)
        tied = tied[np.repeat(size > 1, size)]
    return group


def sort_bucket(length: int, table: pa.Table) -> pa.Table:
    """Find for each string in a bucket of suffixes the least document that has it.

    Gives for each block and name the ranges of strings that an earlier document has.
    """
    names, one, row_name = np.unique(table.column("name").to_numpy(), return_index=True, return_inverse=True)
    first = np.full(len(names), NO_ID)
    np.minimum.at(first, row_name, table.column("first").to_numpy())
    # blocks that have the same text around an anchor share its strings, so each text is sorted once
    data, offsets = text_buffer(table.column("around").take(pa.array(one)))
    count = np.diff(offsets) - length + 1
    starts, text = gather(offsets[:-1], count), np.repeat(np.arange(len(count)), count)
    group = sort_strings(data, starts, length)
    least = np.full(len(starts), NO_ID)
    np.minimum.at(least, group, first[text])
    least = least[group]
    # runs of neighbouring strings with the same least document, and then the blocks that have them
    at = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(least) != 0)])[: len(text)])
    until, least, text = np.append(at[1:], len(starts)), least[at], text[at]
    place = starts[at] - offsets[text]
    low, high = np.searchsorted(text, row_name), np.searchsorted(text, row_name, side="right")
    row, run = np.repeat(np.arange(len(row_name)), high - low), gather(low, high - low)
    copied = least[run] < table.column("last").to_numpy()[row]
    row, run = row[copied], run[copied]
    found = table.select(["block", "name"]).take(pa.array(row))
    for name, values in (("start", pa.array(place[run], pa.int32())), ("stop", pa.array((place + until - at)[run], pa.int32())), ("least", pa.array(least[run]))):
        found = found.append_column(name, values)
    return found


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """Take out of every text the bytes that lie in a string of `length` bytes (24 at least) which
    also starts in a document with a smaller id.

    Returns one row per input row: id, `n_bytes` (UTF-8), `spans` (start and stop of each maximal
    removed stretch, in bytes) and `remaining` (the other bytes, as they can end inside a character).
    Strings are judged on the texts as given. The id is an integer; rows without one count as one
    document after all others, and rows that share an id as one document. Null text is empty.
    """
    if length < LEAD + 8:
        raise ValueError(f"length must be {LEAD + 8} at least")
    doc, text = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)), F.col(f"`{text_col}`")
    blocks = write_blocks(docs.select(doc.alias("doc"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")), "suffix_blocks")
    documents = ("doc", "digest", "text")

    digests = blocks.select("block", F.explode(F.arrays_zip("doc", "digest")).alias("of")).groupBy("block", "of.digest").agg(F.min("of.doc").alias("first"), F.max("of.doc").alias("last"))
    digests = digests.withColumn("least", F.min("first").over(Window.partitionBy("digest"))).filter("least < last")
    whole = keep_by_block(digests.groupBy("block").agg(F.collect_list(F.struct("digest", "least")).alias("whole")), "whole_copies")
    blocks = blocks.join(whole, "block", "left")

    def whole_copies(cells: dict, part: pa.RecordBatch) -> np.ndarray:
        """Which texts an earlier document has as a whole."""
        if not cells["whole"].is_valid:
            return np.zeros(part.num_rows, dtype=bool)
        known = cells["whole"].values
        least = known.field("least").take(pc.index_in(part.column("digest"), known.field("digest"))).fill_null(NO_ID)
        return least.to_numpy(zero_copy_only=False) < part.column("doc").to_numpy()

    def suffixes(cells: dict, part: pa.RecordBatch) -> Suffixes:
        found = Suffixes(part.column("text"), length)
        found.keep(~whole_copies(cells, part)[found.doc])
        return found

    def ask(cells: dict, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pairs = []
        for part in chunks(rows):
            found = suffixes(cells, part)
            pairs.append(np.stack([found.key, part.column("doc").to_numpy()[found.doc].view(np.uint64)]))
        keys, docs = np.concatenate(pairs, axis=1)
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        other = new | np.concatenate([[True], docs[1:] != docs[:-1]])[: len(keys)]
        at = np.flatnonzero(new)
        own = np.add.reduceat(other.astype(np.int32), at) if len(at) else at
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), cells["block"].as_py())), pa.array(keys[at].view(np.int64)), pa.array(own, pa.int32())], ["block", "key", "documents"])

    asked = corpus_totals(each_block(blocks, ask, "block long, key long, documents int", documents), "documents").filter("all_documents > 1")
    answer = F.collect_list(F.struct("key", (F.col("all_documents") > hot_documents).alias("hot")))
    shared = keep_by_block(asked.groupBy("block").agg(answer.alias("shared")), "shared_suffixes")
    told = blocks.join(shared, "block")

    def shared_suffixes(cells: dict, part: pa.RecordBatch) -> tuple[Suffixes, np.ndarray]:
        """The suffixes of a part that other documents may have, and which stand for one string."""
        found = suffixes(cells, part)
        keys, hot = cells["keys"], cells["hot"]
        at = np.minimum(np.searchsorted(keys, found.key), max(len(keys) - 1, 0))
        known = keys[at] == found.key if len(keys) else np.zeros(len(found.key), dtype=bool)
        found.keep(known)
        return found, found.split(hot[at[known]])

    def answers(cells: dict) -> dict:
        keys = numbers(cells["shared"], "key").view(np.uint64)
        order = np.argsort(keys)
        return cells | {"keys": keys[order], "hot": numbers(cells["shared"], "hot").astype(bool)[order]}

    def sample(cells: dict, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, _ = shared_suffixes(answers(cells), next(chunks(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(signed(found.lead[:: max(1, len(found.lead) // 256)]))], ["lead"])

    size = shared.agg(F.sum(F.size("shared"))).first()[0] or 0
    n_buckets = size // BUCKET_ROWS + 1
    parts = max(RANGE_PARTS, n_buckets // MOST_SPLITTERS)
    n_ranges = n_buckets // parts + 1
    shares = [i / n_ranges for i in range(1, n_ranges)]
    splitters = np.zeros(0, dtype=np.int64)
    if shares:
        splitters = np.unique(each_block(told, sample, "lead long", documents).agg(F.percentile_approx("lead", shares, 10 * MOST_SPLITTERS)).first()[0] or [])

    def send(cells: dict, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Each distinct text around an anchor once, with its bucket and the ids that the block has it from."""
        cells, tables = answers(cells), []
        for part in chunks(rows):
            found, single = shared_suffixes(cells, part)
            names, docs = found.names(), part.column("doc").to_numpy()[found.doc]
            # equal leading bytes have one bucket; strings that are dealt by themselves go by all bytes
            bucket = np.searchsorted(splitters, signed(found.lead), side="right") * parts + (found.key % np.uint64(parts)).astype(np.int64)
            bucket[single] = -1 - (names[single] % np.uint64(n_buckets)).astype(np.int64)
            order = np.lexsort((docs, names))
            at = np.flatnonzero(np.concatenate([[True], np.diff(names[order]) != 0])[: len(order)])
            one, end = order[at], order[np.append(at[1:], len(order)) - 1] if len(order) else order
            size = found.high[one] + length - found.low[one]
            around = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(one), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)), pa.py_buffer(found.data[gather(found.low[one], size)])])
            tables.append(pa.table({"bucket": bucket[one], "name": names[one].view(np.int64), "first": docs[one], "last": docs[end], "around": around.cast(pa.binary())}))
        together = pa.concat_tables(tables)
        names, first, last = (together.column(c).to_numpy() for c in ("name", "first", "last"))
        order = np.argsort(names, kind="stable")
        at = np.flatnonzero(np.concatenate([[True], np.diff(names[order]) != 0])[: len(order)])
        if not len(at):
            return
        out = together.select(["bucket", "name", "around"]).take(pa.array(order[at])).combine_chunks()
        ids = [np.minimum.reduceat(first[order], at), np.maximum.reduceat(last[order], at)]
        block = np.full(len(at), cells["block"].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(block), *(out.column(c).combine_chunks() for c in out.column_names), *map(pa.array, ids)], ["block", *out.column_names, "first", "last"])

    sent = each_block(told, send, "block long, bucket long, name long, around binary, first long, last long", documents)
    copies = sent.groupBy("bucket").applyInArrow(lambda table: sort_bucket(length, table), "block long, name long, start int, stop int, least long")
    copied = keep_by_block(copies.groupBy("block").agg(F.collect_list(F.struct("name", "start", "stop", "least")).alias("copies")), "copied_strings")

    def remove(cells: dict, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cells = answers(cells)
        names = numbers(cells["copies"], "name").view(np.uint64)
        order = np.argsort(names, kind="stable")
        names = names[order]
        start, stop, least = (numbers(cells["copies"], c)[order] for c in ("start", "stop", "least"))
        for part in chunks(rows):
            found, _ = shared_suffixes(cells, part)
            own = found.names()
            low, high = np.searchsorted(names, own), np.searchsorted(names, own, side="right")
            row, place = np.repeat(np.arange(len(own)), high - low), gather(low, high - low)
            earlier = least[place] < part.column("doc").to_numpy()[found.doc[row]]
            row, place = row[earlier], place[earlier]
            change = np.zeros(len(found.data) + 1, dtype=np.int32)
            np.add.at(change, found.low[row] + start[place], 1)
            np.add.at(change, found.low[row] + stop[place] + length - 1, -1)
            whole = whole_copies(cells, part) & (np.diff(found.offsets) >= length)
            gone = (np.cumsum(change[:-1]) > 0) | np.repeat(whole, np.diff(found.offsets))
            yield without(part.column("doc"), found.data, found.offsets, gone)

    full = blocks.join(shared, "block", "left").join(copied, "block", "left")
    rows = each_block(full, remove, "doc long, n_bytes long, spans array<struct<start: long, stop: long>>, remaining binary", documents)
    return rows.select(F.nullif("doc", F.lit(NO_ID)).alias(id_col), "n_bytes", "spans", "remaining")


def signed(lead: np.ndarray) -> np.ndarray:
    """The same order in signed numbers."""
    return (lead ^ np.uint64(1 << 63)).view(np.int64)


def without(docs: pa.Array, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    """Rows of what is left of texts that lie end to end, and of the stretches that are gone."""
    edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    inner = np.unique(inner[gone[inner] & gone[inner - 1]])  # a stretch ends with its document
    start = np.sort(np.concatenate([np.flatnonzero(edge == 1), inner]))
    stop = np.sort(np.concatenate([np.flatnonzero(edge == -1), inner]))
    first = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    spans = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays([pa.array(start - base), pa.array(stop - base)], ["start", "stop"]))
    left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    remaining = pa.BinaryArray.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
    return pa.RecordBatch.from_arrays([docs, pa.array(np.diff(offsets)), spans, remaining], ["doc", "n_bytes", "spans", "remaining"])
