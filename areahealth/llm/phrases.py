"""Phrases whose words occur together far more often than their parts alone.

Every run of words gets a Rabin-Karp fingerprint from running sums of a polynomial, so runs of all
lengths cost the same. The corpus adds up fingerprints; a run is asked about only if both runs that
are one word shorter are frequent, which spares nearly all long ones. Blocks of documents are the
pointers to the occurrences: a block learns how often each of its fingerprints occurs, and one block
that has a frequent one turns it into text. Answers come in the order of the questions, which a block
works out again, so the fingerprints themselves travel only once and packed.

That all occurrences have this text is verified: for groups of fingerprints, a checksum of the text of
every occurrence must equal that of the phrases times their counts. If two phrases share a
fingerprint, it does not, and everything is counted anew with other fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areahealth.llm.blocks import BLOCK_BYTES, PART_KEYS, add_up, answers, by_block, each_block, keyed, write_blocks
from areahealth.llm.words import _hashes, _power_tables, byte_class, chunks, find_words, gather, mix
from areahealth.session import materialize

#: Marks that no phrase crosses.
BREAKS = b".,;:!?\n\x0b\x0c\r"
IN_WORDS = byte_class(BREAKS + b" \t")
IS_BREAK = ~byte_class(BREAKS)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Parts in which each language is ranked before its best phrases meet in one task.
RANK_PARTS = 64
#: Groups of fingerprints with a checksum of their own.
CHECKSUMS = 64


class Runs:
    """The words of some texts, and fingerprints of the runs of words within a piece and language."""

    def __init__(self, rows: pa.RecordBatch, attempt: int = 0):
        self.words = find_words(rows.column("text"), IN_WORDS)
        owner = self.words.owner()
        breaks = np.concatenate([[0], np.cumsum(IS_BREAK[self.words.data])])[self.words.start]
        langs = rows.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[owner]
        seeds = np.array([int.from_bytes(hashlib.blake2b(f"{attempt} {x}".encode(), digest_size=8).digest(), "little") for x in self.langs], dtype=np.uint64)
        self.seed = seeds[self.lang] if len(owner) else owner.astype(np.uint64)
        power, self.inverse = _power_tables(len(owner) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.words.hashes * power[: len(owner)])])
        # how many words from each one to the end of its piece
        change = np.flatnonzero(np.concatenate([np.diff(owner) + np.diff(breaks) != 0, [True]])[: len(owner)]) + 1
        self.room = np.repeat(change, np.diff(np.concatenate([[0], change]))) - np.arange(len(owner))

    def prints(self, start: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the runs of `size` words from the given words on."""
        return mix((self.sums[start + size] - self.sums[start]) * self.inverse[start] + self.seed[start] + np.uint64(size))

    def possible(self, frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of runs one word longer than the last of `frequent`, which has the
        sorted fingerprints of each length; only those of which both shorter runs are in it."""
        size = len(frequent) + 1
        start = np.flatnonzero(self.room >= size)
        if size > 1:
            known = np.zeros(len(self.room) + 1, dtype=bool)
            shorter = np.flatnonzero(self.room >= size - 1)
            known[shorter] = contains(frequent[-1], self.prints(shorter, size - 1))
            start = start[known[start] & known[start + 1]]
        return start, self.prints(start, size)

    def text(self, start: np.ndarray, size: int) -> pa.Array:
        """The runs as text, in lower case and with single spaces."""
        at, data = self.joined
        width = at[start + size] - 1 - at[start]
        offsets = np.concatenate([[0], np.cumsum(width)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[gather(at[start], width)]))

    def text_hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the bytes of that text, which have nothing in common with the fingerprints."""
        at, data = self.joined
        return _hashes(data, at[start], at[start + size] - 1, False) if len(start) else start.astype(np.uint64)

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins in the text of all words with one space after each, and that text."""
        length = self.words.end - self.words.start + 1
        ends = np.concatenate([[0], np.cumsum(length)])
        joined = LOWER[np.append(self.words.data, np.uint8(0))[gather(self.words.start, length)]]
        joined[ends[1:] - 1] = 0x20
        return ends, joined


def contains(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array `known`; most others fail at their first bits."""
    begins = np.zeros(1 << 20, dtype=bool)
    begins[known >> np.uint64(44)] = True
    out = begins[keys >> np.uint64(44)]
    maybe = np.flatnonzero(out)
    if len(maybe):
        out[maybe] = known[np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)] == keys[maybe]
    return out


def frequent_runs(docs: DataFrame, lang_col: str, text_col: str, most_words: int, least: int) -> DataFrame:
    """Runs of up to `most_words` words that occur `least` times in a language, and how often.

    Returns `lang`, `size`, `phrase` and `count`; the row of size 0 counts all words of a language.
    """
    rows = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    blocks = write_blocks(rows, "phrase_blocks")
    for attempt in count():
        table = materialize(count_runs(blocks, most_words, least, attempt), "frequent-phrases")
        checks = table.filter("size < 0").groupBy("size").agg(F.sum("count").alias("check"))
        if checks.filter(F.col("check") % F.lit(str(2**64)).cast("decimal(20,0)") != 0).isEmpty():
            return table.filter("size >= 0").select("lang", "size", "phrase", F.col("count").cast("long").alias("count"))


def count_runs(blocks: DataFrame, most_words: int, least: int, attempt: int) -> DataFrame:
    """Frequent runs as in `frequent_runs`, and rows of negative size with checksums that are 0 modulo
    2**64 unless two runs share a fingerprint."""
    documents = ("lang", "text")
    text_bytes = blocks.agg(F.sum(F.aggregate("text", F.lit(0).cast("long"), lambda n, x: n + F.coalesce(F.octet_length(x), F.lit(0))))).first()[0]
    # a word and the space after it have some eight bytes
    bits = max(4, int((text_bytes or 0) / 8 / PART_KEYS).bit_length())

    def asked(parts: list[Runs], frequent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sorted fingerprints of the next length that can be frequent, and how often the block has them."""
        return np.unique(np.concatenate([runs.possible(frequent)[1] for runs in parts]), return_counts=True)

    def known(cells: dict, rows: pa.RecordBatch) -> tuple[list[Runs], list[np.ndarray], list[np.ndarray]]:
        """The block's runs; for each length answered so far the sorted fingerprints of the frequent ones,
        and the counts of those that this block writes."""
        parts, frequent, own = [Runs(part, attempt) for part in chunks(rows, size=BLOCK_BYTES // 2)], [], []
        while (name := f"totals_{len(frequent) + 1}") in cells:
            totals, mine = answers(cells[name], "<u8")
            often = totals >= least
            own.append(np.where(mine, totals, 0)[often])
            frequent.append(asked(parts, frequent)[0][often])
        return parts, frequent, own

    def ask(cells: dict, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts, frequent, _ = known(cells, rows)
        keys, counts = asked(parts, frequent)
        yield keyed(cells["block"].as_py(), keys, counts.astype(np.uint64), bits)

    def write(cells: dict, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts, frequent, owned = known(cells, rows)
        checks = np.zeros(CHECKSUMS, dtype=np.uint64)
        for runs in parts:
            for lang, name in enumerate(runs.langs):
                yield counted([name], 0, pa.array([""]), np.array([(runs.lang == lang).sum()]))
            for size, (known_keys, own) in enumerate(zip(frequent, owned, strict=True), 1):
                start, keys = runs.possible(frequent[: size - 1])
                here = contains(known_keys, keys)
                start, keys = start[here], keys[here]
                hashes, group = runs.text_hashes(start, size), (keys % np.uint64(CHECKSUMS)).astype(np.int64)
                np.add.at(checks, group, hashes)
                at = np.searchsorted(known_keys, keys)
                mine = np.flatnonzero(own[at] > 0)
                mine = mine[np.unique(at[mine], return_index=True)[1]]
                total = own[at[mine]]
                own[at[mine]] = 0  # written once
                np.subtract.at(checks, group[mine], hashes[mine] * total)
                yield counted([runs.langs[i] for i in runs.lang[start[mine]].tolist()], size, runs.text(start[mine], size), total)
        yield pa.RecordBatch.from_arrays([pa.array([None] * CHECKSUMS, pa.string()), pa.array(-1 - np.arange(CHECKSUMS), pa.int32()), pa.array([""] * CHECKSUMS), pa.array(checks.view(np.int64))], ["lang", "size", "phrase", "n"])

    told = blocks
    for size in range(1, most_words + 1):
        sent = each_block(told, ask, "block long, part int, keys binary, values binary", documents)
        told = told.join(by_block(add_up(sent, "<u8", f"run-counts-{size}"), f"totals_{size}"), "block", "left")
    found = each_block(told, write, "lang string, size int, phrase string, n long", documents)
    return found.groupBy("lang", "size", "phrase").agg(F.sum(F.col("n").cast("decimal(20,0)")).alias("count"))


def counted(langs: list[str], size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(np.full(len(phrases), size), pa.int32()), phrases, pa.array(counts.astype(np.int64))], ["lang", "size", "phrase", "n"])


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most_words: int = 3, least: int = 10, most_phrases: int = 2000, swallowed_percent: int = 50) -> DataFrame:
    """The best phrases of two to `most_words` words in each language.

    Words end at spaces, tabs and punctuation, phrases at punctuation and line ends; A-Z counts as
    lower case. A phrase occurs `a` times, `least` at least. Its score is a million times a * a / (l * r),
    rounded down, for the counts `l` and `r` of its parts at the cut where that is lowest. Phrases inside
    a longer one that has `swallowed_percent` of their occurrences are left out. Ties go to the more
    frequent and then to the first by bytes; `rank` starts at 1, and `n` counts the language's words.
    A null language is `und`, a null text is empty; rows that repeat count each time.
    """
    table = frequent_runs(docs, lang_col, text_col, most_words, least)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    found = table.filter("size > 1").withColumnRenamed("count", "a")
    counts = table.filter("size > 0").select("lang", F.col("phrase").alias("part"), "count")
    cut = found.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.withColumnsRenamed({"part": side, "count": name}), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    cut = cut.withColumns({"above": a * a * 1_000_000, "below": l * r})
    best = cut.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n)))))
    longer = found.filter("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = best.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < swallowed_percent * F.col("a")))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # each part of a language sends on its best, so no task ranks all of them
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(spread)).filter(F.col("rank") <= most_phrases)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= most_phrases)
    total = table.filter("size = 0").select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
