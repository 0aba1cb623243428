"""Token counts of a word-level byte-pair vocabulary, without making tokens.

A word's symbols form a linked list, and a heap holds its neighbouring pairs by rank. Each merge
takes one symbol away, so a word has as many tokens as symbols less merges. No identifier is
emitted, and each distinct word is merged once while it stays in the worker's cache.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from areahealth.llm.byte_pairs import byte_symbols
from areahealth.llm.words import Remembered, chunks, find_units, text_buffer

#: The split pattern of lower-cased texts; white space between words is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

#: Words whose counts are remembered; more than these start a new cache.
CACHED_WORDS = 2_000_000


class Counter:
    """Counts the tokens of texts under the vocabulary of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, symbols = spec["model"]["vocab"], byte_symbols()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.inner = [vocabulary[symbols[byte]] for byte in range(256)]
        self.last = [vocabulary[symbols[byte] + suffix] for byte in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((vocabulary[a], vocabulary[b]), (rank, vocabulary[a + b]))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.known = Remembered(CACHED_WORDS)

    def count_word(self, word: str) -> int:
        """Tokens of one word: its symbols less the merges that apply, lowest rank first."""
        raw = word.encode()
        symbols = [self.inner[byte] for byte in raw]
        symbols[-1] = self.last[raw[-1]]
        merges, n = self.merges, len(symbols)
        heap = [(found[0], i, found[1], pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
        if not heap:
            return n
        heapify(heap)
        after, before, left = [*range(1, n + 1)], [*range(-1, n - 1)], n
        while heap:
            _, i, made, pair = heappop(heap)
            j = after[i]
            if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # a symbol of this pair has been merged since
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                if found := merges.get(pair := (made, symbols[k])):
                    heappush(heap, (found[0], i, found[1], pair))
            if (h := before[i]) >= 0 and (found := merges.get(pair := (symbols[h], made))):
                heappush(heap, (found[0], h, found[1], pair))
        return left

    def count_string(self, text: str) -> int:
        """Tokens of a string; a special token's string inside it counts as one."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            # one lower-case sigma, as each character is lowered by itself
            plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.count_word, self.words.findall(plain)))
        return total

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; null is empty. Words split alike wherever they stand."""
        if len(self.known.keys) > self.known.most:
            self.known.clear()
        units = find_units(texts)
        counts = self.known.look_up(units, lambda new: np.array([self.count_string(word) for word in new], dtype=np.int64))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[units.first])


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter for each Python worker and file."""
    return Counter(path)


def count_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Replace every text by `n_bytes` (UTF-8) and `n_tokens`.

    `path` must be readable by every executor. Null text is empty; repeated rows stay; columns
    with those names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", text_col)]
    rows = docs.select(*[f"`{c}`" for c in kept], f"`{text_col}`")
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), "n_bytes long, n_tokens long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(path)
        for batch in batches:
            for part in chunks(batch, text_col):
                texts = part.column(text_col)
                counts = pa.array(own.count(texts), pa.int64())
                sizes = pa.array(np.diff(text_buffer(texts)[1]), pa.int64())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), sizes, counts], [*kept, "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, schema)
