"""Find benchmark passages in training texts with an FM-index for each shard of the corpus.

A shard is a run of documents that one task reads, held as a sequence of word symbols. Only
stretches of words that the benchmark itself uses can contain one of its phrases, so the index
covers those stretches and stays small. All phrases are searched backwards together through
wavelet-tree ranks, their occurrences are located by sampled suffix positions, and overlapping
occurrences are merged into the spans to remove.

The benchmark is taken in blocks of bounded size; each block is one more pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areahealth.llm.words import ALPHANUMERIC, chunks, find_words, gather

#: Consecutive words of a benchmark item that make an overlap.
WINDOW_WORDS = 13
#: Bytes of text in one index.
SHARD_BYTES = 16 << 20
#: Bytes of benchmark text searched for in one pass.
BLOCK_BYTES = 8 << 20
#: Every so many suffixes keep their position.
SAMPLE_EVERY = 8

SPAN = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
ADDED = {"n_words": "long", "spans": "array<struct<first_word:int,end_word:int,start:int,end:int>>", "items": "array<string>"}


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the sorted prefix.

    Each zero ends a stretch and sorts as a symbol of its own, so the rounds follow the longest
    stretch and not the text.
    """
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + np.count_nonzero(ends)).astype(np.int64)
    width = 1
    while True:
        following = np.zeros(len(rank), dtype=np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (rank.max() + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        width *= 2


class FMIndex:
    """An index of a sequence of symbols from 1 to `most`; zeros end its stretches."""

    def __init__(self, symbols: np.ndarray, most: int):
        order = suffix_array(symbols)
        self.transform = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=most + 1))])
        starts = np.concatenate([[True], symbols[:-1] == 0])
        # the walk back from an occurrence ends at a sample and never leaves its stretch
        self.position = np.where((order % SAMPLE_EVERY == 0) | starts[order], order, -1)
        self.levels = []
        level = self.transform
        for bit in range(int(most).bit_length() - 1, -1, -1):
            ones = (level >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            level = np.concatenate([level[~ones], level[ones]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transformed sequence."""
        start = np.zeros_like(upto)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            upto = np.where(one, zeros[-1] + upto - zeros[upto], zeros[upto])
        return upto - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows of equal length."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.transform))
        for symbol in phrases.T[::-1]:
            low, high = (self.before[symbol] + self.rank(symbol, x) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places in the sequence of the given suffixes."""
        found, steps = self.position[rows], np.zeros(len(rows), dtype=np.int64)
        open_ = np.flatnonzero(found < 0)
        while len(open_):
            symbol = self.transform[rows[open_]]
            rows = rows.copy()
            rows[open_] = self.before[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            found[open_] = self.position[rows[open_]]
            open_ = open_[found[open_] < 0]
        return found + steps


class Phrases:
    """The distinct windows of a block of benchmark items, as rows of vocabulary symbols."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.vocabulary = np.unique(words.hashes)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True
        symbols = np.searchsorted(self.vocabulary, words.hashes) + 1
        holders: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
            length = min(window, b - a)
            for k in range(a, b - length + 1 if length else a):
                holders.setdefault(int(length), {}).setdefault(tuple(symbols[k : k + length].tolist()), set()).add(item)
        self.by_length = {length: (np.array([*found], dtype=np.int64), [*found.values()]) for length, found in sorted(holders.items())}
        self.least = min(holders, default=0)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each word, 0 for those that the benchmark does not use."""
        out = np.zeros(len(hashes), dtype=np.int64)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[likely]
        out[likely[same]] = at[same] + 1
        return out


class Shard:
    """Documents that are indexed together."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.parts, self.n_bytes, self.total = phrases, [], 0, 0
        self.counts, self.starts, self.ends, self.symbols, self.places = [], [], [], [], []

    def add(self, part: pa.RecordBatch, text_col: str) -> None:
        words = find_words(part.column(text_col), ALPHANUMERIC)
        counts = np.diff(words.first)
        code_points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        text_start = np.repeat(code_points[words.offsets[:-1]], counts)
        symbols = self.phrases.symbols(words.hashes)
        # stretches of benchmark words inside a document; those shorter than any phrase hold none
        used = np.concatenate([[False], symbols > 0, [False]])
        begin = used[1:-1] & ~used[:-2]
        edges = words.first[:-1][counts > 0]
        begin[edges] = used[1:-1][edges]
        begins = np.flatnonzero(begin)
        stops = np.flatnonzero(used[1:-1] & ~(used[2:] & ~np.append(begin[1:], False))) + 1
        long = stops - begins >= self.phrases.least
        if long.any():
            lengths = (stops - begins)[long] + 1
            places = gather(begins[long], lengths)
            own = symbols[np.minimum(places, len(symbols) - 1)]
            own[np.cumsum(lengths) - 1] = 0
            self.symbols.append(own)
            self.places.append(places + self.total)
        self.parts.append(part)
        self.n_bytes += len(words.data)
        self.total += len(symbols)
        self.counts.append(counts)
        self.starts.append((code_points[words.start] - text_start).astype(np.int32))
        self.ends.append((code_points[words.end] - text_start).astype(np.int32))

    def occurrences(self) -> Iterator[tuple[np.ndarray, int, list[set]]]:
        """For each phrase length: the first words of all occurrences, and the items they are of."""
        if not self.symbols:
            return
        symbols, places = np.concatenate(self.symbols), np.concatenate(self.places)
        index = FMIndex(symbols, len(self.phrases.vocabulary))
        for length, (rows, holders) in self.phrases.by_length.items():
            low, high = index.search(rows)
            found = index.locate(gather(low, high - low))
            yield places[found], length, [holders[i] for i in np.repeat(np.arange(len(rows)), high - low)]

    def rows(self, kept: list[str]) -> Iterator[pa.RecordBatch]:
        """The documents with all that has been found in them, in this pass and before."""
        counts = np.concatenate(self.counts)
        first = np.concatenate([[0], np.cumsum(counts)])
        marks = np.zeros(self.total + 1, dtype=np.int64)
        items: dict[int, set] = {}
        doc = 0
        for part in self.parts:
            before = zip(part.column("spans").to_pylist(), part.column("items").to_pylist(), strict=True)
            for k, (spans, names) in enumerate(before, doc):
                for span in spans:
                    marks[first[k] + span["first_word"]] += 1
                    marks[first[k] + span["end_word"]] -= 1
                if names:
                    items[k] = set(names)
            doc += part.num_rows
        for places, length, holders in self.occurrences():
            np.add.at(marks, places, 1)
            np.add.at(marks, places + length, -1)
            for k, names in zip((np.searchsorted(first, places, side="right") - 1).tolist(), holders, strict=True):
                items.setdefault(k, set()).update(names)
        hit = np.concatenate([[False], np.cumsum(marks[:-1]) > 0, [False]])
        begin = hit[1:-1] & ~hit[:-2]
        edges = first[:-1][counts > 0]
        begin[edges] = hit[1:-1][edges]
        begins = np.flatnonzero(begin)
        stops = np.flatnonzero(hit[1:-1] & ~(hit[2:] & ~np.append(begin[1:], False))) + 1
        owner = np.searchsorted(first, begins, side="right") - 1
        starts, ends = np.concatenate(self.starts), np.concatenate(self.ends)
        spans = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (begins - first[owner], stops - first[owner], starts[begins], ends[stops - 1])], fields=[*SPAN])
        upto = np.searchsorted(owner, np.arange(len(counts) + 1))
        doc = 0
        for part in self.parts:
            n = part.num_rows
            own = pa.ListArray.from_arrays(pa.array(upto[doc : doc + n + 1] - upto[doc], pa.int32()), spans.slice(upto[doc], upto[doc + n] - upto[doc]))
            names = pa.array([sorted(items.get(k, ())) for k in range(doc, doc + n)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(counts[doc : doc + n], pa.int64()), own, names], [*kept, *ADDED])
            doc += n


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add to every document its words that repeat a window of a benchmark item.

    Adds `n_words`, `spans` (merged, by word and by code point, ends exclusive) and `items` (the
    items with a window in the text, as sorted strings); the text itself stays with `keep_text`.
    An item of fewer words than the window, but not none, is one window. Words are runs of
    letters, digits and non-ASCII characters, in either case. Null text has no words; repeated
    rows stay; columns with the added names are replaced. Items without an id count as "null".
    """
    kept = [c for c in docs.columns if c not in ADDED and c != text_col]
    out = docs.select(*[f"`{c}`" for c in kept], f"`{text_col}`").withColumns({"spans": F.array().cast(ADDED["spans"]), "items": F.array().cast("array<string>")})
    names = [*kept, text_col]
    schema = ", ".join([*(f"`{c}` {out.schema[c].dataType.simpleString()}" for c in names), *(f"{c} {kind}" for c, kind in ADDED.items())])
    items = benchmark.select(F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("null")).alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = Phrases([(row.item, row.text) for row in chosen.toLocalIterator()], window)

        def run(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            shard = Shard(phrases)
            for batch in batches:
                for part in chunks(batch, text_col):
                    shard.add(part, text_col)
                    if shard.n_bytes >= SHARD_BYTES:
                        yield from shard.rows(names)
                        shard = Shard(phrases)
            if shard.parts:
                yield from shard.rows(names)

        out = out.mapInArrow(run, schema)
    return out if keep_text else out.drop(text_col)


def contaminated(least_percent: int = 5) -> Column:
    """Whether at least this share of a document's words repeats benchmark text."""
    hit = n_hit()
    return (hit > 0) & (100 * hit >= least_percent * F.col("n_words"))


def n_hit() -> Column:
    """Words inside a document's spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
