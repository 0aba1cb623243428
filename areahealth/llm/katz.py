"""Text scores from a Katz backoff model of the corpus.

Counts are discounted by Good and Turing's estimate; a pair of words that is not in the table backs
off to the single word, with a weight that makes each history's probabilities sum to one exactly.

The corpus is cut into blocks of documents, each with its own sorted list of distinct words. All
corpus-wide numbers come from one kind of exchange: every block sends its keys with their values
to partitions by key range, which add them up and send the totals back. Keys and values travel as
packed arrays, once per block and not once per token. Blocks and totals are bucketed by block, so
that joining them moves neither.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areahealth.llm.blocks import PART_KEYS, add_up, answers, by_block, keep_by_block, keyed, pack, unpack
from areahealth.llm.words import chunks, find_words, mix

#: Tokens in a block, about.
BLOCK_TOKENS = 1 << 19
#: Counts above this are taken as they are.
DISCOUNTED = 5
END = np.uint64(0x5E_ED_0F_7E_87_00_00_01)
#: Part of a count that every history keeps for what follows it for the first time.
RESERVED = 0.5
#: What is left of a probability is more than this, but for rounding.
ROUNDING = 1e-15


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts and totals of a table of counts."""

    factors: np.ndarray
    total: float
    distinct: int
    unseen: float

    @classmethod
    def of(cls, repeats: np.ndarray, total: float, distinct: int) -> Discounts:
        """From the numbers of keys that occur 1, 2, ... times."""
        r = np.arange(1, DISCOUNTED + 1)
        n = np.maximum(repeats.astype(float), 1e-9)
        common = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        factors = ((r + 1) * n[1:] / n[:-1] / r - common) / (1 - common) if common != 1 else np.zeros(DISCOUNTED)
        # where the numbers are too few to follow the law, take half a count off
        factors = np.where((factors > 0) & (factors < 1), factors, (r - 0.5) / r)
        lost = (repeats[:DISCOUNTED] * r * (1 - factors)).sum()
        return cls(np.concatenate([[0.0], factors]), total, distinct, (lost + RESERVED) / (total + RESERVED))

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.where(counts <= DISCOUNTED, self.factors[np.minimum(counts, DISCOUNTED)], 1.0)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of single words by their counts; all unseen words together have what is left."""
        return np.where(counts > 0, self.discounted(counts) / (self.total + RESERVED), self.unseen)


@dataclass
class Block:
    """Documents with their tokens as places in the block's sorted distinct words."""

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    held_out: np.ndarray

    def in_training(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.lengths)

    def histories(self) -> np.ndarray:
        """The token before each token; texts begin after an end."""
        before = np.concatenate([[0], self.tokens[:-1]])
        before[np.cumsum(self.lengths) - self.lengths] = np.searchsorted(self.words, END)
        return before

    def pairs(self, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sorted keys of the distinct pairs that can be in the table; for each an example token, and
        for all tokens that have one, the token and the place of its pair."""
        before = self.histories()
        can = np.flatnonzero((counts[before] > 0) & (counts[self.tokens] > 0))
        keys, example, places = np.unique(short(mix(self.words[before[can]] * np.uint64(3) + self.words[self.tokens[can]])), return_index=True, return_inverse=True)
        return keys, can[example], can, places


def short(hashes: np.ndarray) -> np.ndarray:
    """Hashes without their last two bytes, as they travel."""
    return hashes & np.uint64(0xFFFFFFFFFFFF0000)


def cut_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of (doc, held_out, text) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, hashes, lengths = [], [], []

        def block() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate([*hashes, [END]]), return_inverse=True)
            table = pa.Table.from_batches(parts).combine_chunks()
            docs = table.column("doc").combine_chunks() if table.num_rows else table.column("doc")
            one = lambda x: pa.array([x], pa.binary())
            held_out = table.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8)
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), one(held_out.tobytes()),
                 one(pack(np.concatenate(lengths).astype(np.uint32))), one(pack(words)), one(pack(tokens[:-1].astype(np.uint32))), pa.array([len(words)]), pa.array([len(tokens) - 1])],
                ["block", "docs", "held_out", "lengths", "words", "tokens", "n_words", "n_tokens"])

        for batch in batches:
            for part in chunks(batch, size=1 << 18):
                found = find_words(part.column("text"))
                counts = np.diff(found.first)
                own = np.full(len(found.hashes) + len(counts), END)
                own[np.arange(len(found.hashes)) + found.owner()] = found.hashes
                parts.append(part.select(["doc", "held_out"]))
                hashes.append(own)
                lengths.append(counts + 1)
                if sum(map(len, hashes)) >= BLOCK_TOKENS:
                    yield block()
                    parts, hashes, lengths = [], [], []
        if parts:
            yield block()

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "held_out", "text").mapInArrow(run, f"block long, docs array<{kind}>, held_out binary, lengths binary, words binary, tokens binary, n_words long, n_tokens long")


def exchange(blocks: DataFrame, request: Callable[[Block, list[np.ndarray]], tuple[np.ndarray, np.ndarray]], kind: str, bits: int, name: str) -> DataFrame:
    """Add up values by key over all blocks and give each block the totals of its keys.

    `request` gives a block's sorted keys and their values of type `kind`. The result is that of `add_up`;
    rows without a block have the numbers of keys by total from 1, the keys and the grand total.
    """

    def send(block: int, own: Block, totals: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield keyed(block, *request(own, totals), bits)

    def summary(sums: np.ndarray) -> np.ndarray:
        repeats = np.bincount(np.minimum(sums, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
        return np.concatenate([repeats, [np.count_nonzero(sums), sums.sum(dtype=np.int64)]]).astype(np.int64)

    sent = each_block(blocks, send, "block long, part int, keys binary, values binary")
    return add_up(sent, kind, name, finish=weights) if kind == "<c16" else add_up(sent, kind, name, summary=summary)


def weights(taken: np.ndarray) -> np.ndarray:
    """Backoff weights of histories by what the pairs in the table take of them: in pairs and in single words."""
    return np.maximum(1 - taken.real, ROUNDING) / np.maximum(1 - taken.imag, ROUNDING)


def each_block(blocks: DataFrame, work: Callable[[int, Block, list], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to each block and the totals that have been joined to it."""
    replies = sorted(c for c in blocks.columns if c.startswith("totals_"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = lambda name: batch.column(name)[i].as_py()
                own = Block(unpack(cell("words"), "<u8"), unpack(cell("tokens"), "<u4").astype(np.int64), unpack(cell("lengths"), "<u4").astype(np.int64), np.frombuffer(cell("held_out"), dtype=bool))
                totals = []
                for name in replies:
                    totals.append(answers(batch.column(name)[i], f"<{name.rpartition('_')[2]}"))
                yield from work(cell("block"), own, [*totals, batch.column("docs")[i].values] if "docs" in batch.schema.names else totals)

    return blocks.mapInArrow(run, schema)


def discounts(totals: DataFrame) -> Discounts:
    """Sum up the few numbers that each partition of an exchange leaves."""
    numbers = sum((np.frombuffer(r.totals, dtype=np.int64) for r in totals.filter("block is null").select("totals").toLocalIterator()), np.zeros(DISCOUNTED + 3, dtype=np.int64))
    return Discounts.of(numbers[: DISCOUNTED + 1], float(numbers[-1]), int(numbers[-2]))


def score(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which the boolean column `held_out` is false.

    Returns id, held_out, `n_tokens` (words split at ASCII white space, A-Z in lower case, and an
    end), `n_known` of them that training has, `train_tokens`, `base_score` (log10 probability under
    single words with half a count added) and `score` (under the backoff model). One row per input
    row; null text is empty; a null `held_out` counts as false.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc"), F.coalesce(F.col(f"`{held_out}`"), F.lit(False)).alias("held_out"), F.col(f"`{text_col}`").alias("text"))
    blocks = keep_by_block(cut_blocks(rows), "word_blocks", "none")
    size = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    word_bits, pair_bits = (max(4, int((n or 0) / PART_KEYS).bit_length()) for n in size)
    numbers = blocks.drop("docs", "n_words", "n_tokens")

    def count_words(own: Block, _: list) -> tuple[np.ndarray, np.ndarray]:
        return short(own.words), np.bincount(own.tokens[own.in_training()], minlength=len(own.words)).astype(np.uint64)

    words = exchange(numbers, count_words, "<u8", word_bits, "word-counts")
    single = discounts(words)

    def count_pairs(own: Block, totals: list) -> tuple[np.ndarray, np.ndarray]:
        keys, _, tokens, places = own.pairs(totals[0][0])
        return keys, np.bincount(places[own.in_training()[tokens]], minlength=len(keys)).astype(np.uint64)

    word_totals = by_block(words, "totals_1_u8")
    numbers = numbers.join(word_totals, "block", "left")
    pairs = exchange(numbers, count_pairs, "<u8", pair_bits, "pair-counts")
    double = discounts(pairs)

    def mass(own: Block, totals: list) -> tuple[np.ndarray, np.ndarray]:
        """What the pairs in the table take of each history: in pairs and in single words."""
        (counts, _), (together, first) = totals
        _, example, _, _ = own.pairs(counts)
        mine = np.flatnonzero(first & (together > 0))
        history, word = own.histories()[example[mine]], own.tokens[example[mine]]
        taken = double.discounted(together[mine]) / (counts[history] + RESERVED)
        sums = [np.bincount(history, x, minlength=len(own.words)) for x in (taken, single.probability(counts[word]))]
        return short(own.words), (sums[0] + 1j * sums[1])

    pair_totals = by_block(pairs, "totals_2_u8")
    numbers = numbers.join(pair_totals, "block", "left")
    backoff = exchange(numbers, mass, "<c16", word_bits, "backoff")

    def evaluate(_: int, own: Block, totals: list) -> Iterator[pa.RecordBatch]:
        (counts, _), (together, _), (weight, _), ids = totals
        history = own.histories()
        chance = weight[history] * single.probability(counts)[own.tokens]
        _, _, tokens, places = own.pairs(counts)
        in_table = together[places] > 0
        tokens, places = tokens[in_table], places[in_table]
        chance[tokens] = double.discounted(together[places]) / (counts[history[tokens]] + RESERVED)
        base = np.log10((counts + 0.5) / (single.total + 0.5 * (single.distinct + 1)))[own.tokens]
        starts = np.cumsum(own.lengths) - own.lengths
        known = np.add.reduceat((counts > 0)[own.tokens].astype(np.int64), starts)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(own.held_out), pa.array(own.lengths), pa.array(known), pa.array(np.full(len(starts), int(single.total))), pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
            ["doc", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    full = blocks
    for totals in (word_totals, pair_totals, by_block(backoff, "totals_3_f8")):
        full = full.join(totals, "block", "left")
    kind = rows.schema["doc"].dataType.simpleString()
    return each_block(full, evaluate, f"doc {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("doc", id_col)
