"""Byte-pair encoding in batched NumPy merge rounds.

Texts are cut into words, and each distinct word is encoded once: the symbols of all new words
lie in one flat array, and each round looks up every neighbouring pair by binary search over the
sorted pair keys and merges the lowest-ranked pair of every word at once. Texts are handled whole;
the memory in use is bounded by one slice of texts and a cache of fixed size.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from areahealth.llm.words import Remembered, chunks, find_units, gather

#: The split pattern that byte-level vocabularies of this family are made with.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: Words whose tokens are remembered between batches; more than these start a new cache.
CACHED_WORDS = 1_000_000
#: White space that is not ASCII; words are cut at ASCII white space only.
OTHER_SPACE = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class Encoder:
    """Encodes and decodes texts with the vocabulary of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.first = np.array([vocabulary[symbols[byte]] for byte in range(256)], dtype=np.int64)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        if len(np.unique(made)) < len(made):
            raise ValueError("two merges make the same token; merging a pair everywhere at once would not be exact")
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        byte_of = {symbol: byte for byte, symbol in symbols.items()}
        contents = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()} | {i: s.encode() for s, i in self.special.items()}
        texts = [contents.get(i, b"") for i in range(max(contents) + 1)]
        self.token_bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.token_length = np.array([len(t) for t in texts])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.forget()

    def forget(self) -> None:
        """Start with an empty cache."""
        self.known = Remembered(CACHED_WORDS)
        self.tokens, self.first_token, self.n_tokens = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, end to end, and how many each has."""
        raw = [piece.encode() for piece in pieces]
        symbols = self.first[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(raw)), [len(x) for x in raw])
        done_tokens, done_owner = [], []
        never = len(self.keys)
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), never - 1)
            rank = np.full(len(symbols), never)
            rank[:-1] = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], never)
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(rank, begins)
            sizes = np.diff(begins, append=len(symbols))
            lowest = np.repeat(lowest, sizes)
            over = lowest == never
            if over.any():  # pieces without a pair to merge leave the array
                done_tokens.append(symbols[over])
                done_owner.append(owner[over])
                symbols, owner, rank, lowest = (x[~over] for x in (symbols, owner, rank, lowest))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == lowest)
            # in a row of equal symbols pairs overlap: take every second one, from the left
            row = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - row) % 2 == 0]
            symbols[hits] = self.made[rank[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        tokens, owner = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (done_tokens, done_owner))
        order = np.argsort(owner, kind="stable")
        return tokens[order], np.bincount(owner, minlength=len(raw))

    def encode_strings(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all strings, end to end, and how many each has.

        Strings of special tokens inside a text become those tokens.
        """
        pieces, counts = [], []
        for text in texts:
            before, at = len(pieces), 0
            for special in self.special_pattern.finditer(text):
                pieces += self.pieces.findall(text[at : special.start()])
                pieces.append((special[0],))
                at = special.end()
            pieces += self.pieces.findall(text[at:] if at else text)
            counts.append(len(pieces) - before)
        distinct = {piece: k for k, piece in enumerate(dict.fromkeys(pieces))}
        ordinary = [piece for piece in distinct if isinstance(piece, str)]
        tokens, lengths = self.merge(ordinary)
        if len(ordinary) < len(distinct):
            special = [piece for piece in distinct if not isinstance(piece, str)]
            tokens, lengths = np.append(tokens, [self.special[s] for (s,) in special]), np.append(lengths, np.ones(len(special), dtype=np.int64))
            distinct = {piece: k for k, piece in enumerate(ordinary + special)}
        places = np.fromiter(map(distinct.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        own = lengths[places]
        total = np.concatenate([[0], np.cumsum(own)])
        return tokens[gather((np.cumsum(lengths) - lengths)[places], own)], np.diff(total[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])

    def learn(self, words: list[str]) -> np.ndarray:
        """Store the tokens of new words and return their places.

        A word that ends in white space other than ASCII is marked by a count of -1: how it splits
        depends on what follows, so texts with such words are encoded as whole strings.
        """
        tokens, counts = self.encode_strings(words)
        counts_known = np.where([word[-1] in OTHER_SPACE for word in words], -1, counts)
        starts = len(self.tokens) + np.cumsum(counts) - counts
        places = len(self.first_token) + np.arange(len(words))
        self.tokens = np.append(self.tokens, tokens)
        self.first_token, self.n_tokens = np.append(self.first_token, starts), np.append(self.n_tokens, counts_known)
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The tokens of every text; null is empty."""
        if len(self.known.keys) > self.known.most:
            self.forget()
        units = find_units(texts)
        places = self.known.look_up(units, self.learn)
        own = self.n_tokens[places]
        total = np.concatenate([[0], np.cumsum(np.maximum(own, 0))])[units.first]
        tokens = self.tokens[gather(self.first_token[places], np.maximum(own, 0))]
        out = [tokens[a:b] for a, b in zip(total[:-1], total[1:], strict=True)]
        for i in np.unique(units.owner()[own < 0]):
            out[i] = self.encode_strings([texts[int(i)].as_py()])[0]
        return out

    def decode(self, tokens: np.ndarray) -> str:
        """The text of the tokens, special ones included; broken UTF-8 turns into U+FFFD."""
        return self.token_bytes[gather(self.token_start[tokens], self.token_length[tokens])].tobytes().decode(errors="replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker and file."""
    return Encoder(path)


def round_trip(docs: DataFrame, path: str, text_col: str = "text", ids: bool = True) -> DataFrame:
    """Encode and decode every text.

    Replaces the text by `n_tokens`, `ids_sha256` (of the ids as little-endian unsigned 32-bit
    integers), `decoded` and, with `ids`, `token_ids`. `path` must be readable by every executor.
    Null text is empty; repeated rows stay; columns with those names are replaced.
    """
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded": "string"} | ({"token_ids": "array<int>"} if ids else {})
    kept = [c for c in docs.columns if c not in added and c != text_col]
    rows = docs.select(*[f"`{c}`" for c in kept], f"`{text_col}`")
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {kind}" for c, kind in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for batch in batches:
            for part in chunks(batch, text_col):
                each = own.encode(part.column(text_col))
                out = {
                    "n_tokens": pa.array([len(x) for x in each], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                    "decoded": pa.array([own.decode(x) for x in each], pa.string()),
                }
                if ids:
                    ends = np.cumsum([0, *(len(x) for x in each)], dtype=np.int32)
                    out["token_ids"] = pa.ListArray.from_arrays(ends, np.concatenate(each).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *out.values()], [*kept, *out])

    return rows.mapInArrow(run, schema)
