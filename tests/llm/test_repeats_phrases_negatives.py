"""Repeated bytes, phrases and hard negatives against plain computations on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from areahealth.llm import hard_negatives, phrases, repeated_bytes


def repeats_by_definition(rows, length):
    """For each row: spans that an earlier document has, and the bytes outside them."""
    last = 1 << 62  # rows without an id come after all others
    first, out = {}, []
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            own = data[k : k + length]
            first[own] = min(first.get(own, last), last if doc is None else doc)
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=int)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < (last if doc is None else doc):
                gone[k + 1 : k + 1 + length] = 1
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
        out.append((doc, len(data), [tuple(x) for x in edges.tolist()], bytes(x for x, g in zip(data, gone[1:], strict=False) if not g)))
    return out


@pytest.mark.parametrize(("length", "hot"), [(50, 10_000), (50, 3), (24, 3)])
def test_repeated_bytes_equal_the_definition(spark, monkeypatch, length, hot):
    monkeypatch.setattr(repeated_bytes, "BUCKET_ROWS", 40)  # many buckets
    r = random.Random(3)
    vocabulary = ["the", "of", "é", "漢字", "a", *(f"w{i}" for i in range(60))]
    line = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    passage = line(30)
    texts = [line(r.randint(1, 200)) for _ in range(60)]
    texts += [line(r.randint(0, 9)) + passage[r.randint(0, 20) :] + line(r.randint(0, 9)) for _ in range(40)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "ab" * 99, "ab" * 77, line(30_000), *texts[:10]]
    rows = [*enumerate(texts), (None, texts[3] + "zz"), (2, texts[2])]
    r.shuffle(rows)
    table = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, doc string").repartition(3)
    found = repeated_bytes.find_repeats(table, length=length, hot_documents=hot).collect()
    got = [(x.doc_id, x.n_bytes, [tuple(s) for s in x.spans], bytes(x.remaining)) for x in found]
    assert sorted(got, key=str) == sorted(repeats_by_definition(rows, length), key=str)
    assert any(x[2] for x in got)


def phrases_by_definition(rows, most):
    counts, total, out = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        found, best = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}, []
        for p, a in found.items():
            score, k = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 2 * b >= a and p in (q[:-1], q[1:]) for q, b in found.items()):
                best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(out)


def test_phrases_equal_the_definition(spark):
    r = random.Random(3)
    vocabulary = ["the", "of", "É", "漢字", "A", *(f"w{i}" for i in range(20))]
    line = lambda n: "".join(r.choice(vocabulary) + r.choice([*[" "] * 8, "\t ", ". ", ",", "\n"]) for _ in range(n))
    rows = [(r.choice(["en", "de", None]), line(r.randint(0, 200)) + "New York city " * (i % 3)) for i in range(200)]
    rows += [("en", None), ("xx", ""), ("xx", "..."), ("en", line(20_000)), rows[0], rows[0]]
    table = spark.createDataFrame([(*x, "clash") for x in rows], "lang string, text string, n string").repartition(3)
    for most in (2000, 5):
        want = phrases_by_definition(rows, most)
        assert sorted(tuple(x) for x in phrases.mine_phrases(table, most_phrases=most).collect()) == want
        assert len({x[0] for x in want}) == 3


def test_blocks_ask_about_their_phrases_in_a_few_packed_rows(spark, monkeypatch):
    asked, add_up = [], phrases.add_up
    monkeypatch.setattr(phrases, "add_up", lambda sent, *rest: (asked.append(sent.count()), add_up(sent, *rest))[1])
    text = " ".join(f"w{i % 997}" for i in range(20_000))
    found = phrases.mine_phrases(spark.createDataFrame([("en", text)], "lang string, text string").coalesce(1))
    assert found.count() > 0
    assert len(asked) == 3 and max(asked) <= 16  # not a row for each of 997 runs


def test_phrase_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, left, right = 3_000_000_019, 3_000_000_021, 3_000_000_037
    table = spark.createDataFrame([("en", 2, "a b", a), ("en", 1, "a", left), ("en", 1, "b", right), ("en", 0, "", 10**11)], "lang string, size int, phrase string, count long")
    monkeypatch.setattr(phrases, "frequent_runs", lambda *_: table)
    assert [x.score for x in phrases.mine_phrases(table).collect()] == [10**6 * a * a // (left * right)]


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    for name, value in {"BLOCK_ROWS": 200, "BLOCK_ANCHORS": 4, "FIRST_DEPTH": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    r = random.Random(3)
    vector = lambda: [r.gauss(0, 0.15) for _ in range(8)]
    rows = [(i, vector(), r.randrange(3)) for i in range(700)]
    rows += [(700 + i, rows[i][1], 1) for i in range(0, 300, 7)]
    rows += [(2000, None, 1), (2100, [1.0] * 7 + [None], 1), (2200, [math.nan] * 8, 1), (2300, vector(), None), (2400, [math.inf] * 8, 2), (2500, [0.1, 0.2], 2), (2600, [], 0), (None, vector(), 1), (2700, [0.0] * 8, 0)]
    table = spark.createDataFrame([(*x, "clash") for x in rows], "vec_id long, embedding array<double>, label int, vector string")
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for anchor, (own, label) in usable.items():
        if anchor % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i, other) for i, (v, other) in usable.items())
            for near, positive, _ in [x for x in scores if x[2] == label and x[1] != anchor][:5]:
                hard = [x for x in scores if x[2] != label and 30 * -near <= 100 * -x[0] <= 90 * -near][:10]
                want += [(anchor, positive, k + 1, i, -near, -score) for k, (score, i, _) in enumerate(hard)]
    assert sorted(tuple(x) for x in hard_negatives.mine_negatives(table, F.col("vec_id") % 50 == 0).collect()) == sorted(want)


def test_pairs_of_blocks_are_not_broadcast(spark):
    # small anchors times all blocks of rows would pass through the driver
    table = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"), (F.col("id") % 3).alias("label"))
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 100 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    assert found.select("anchor_id").distinct().count() == 30


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for found in (repeated_bytes.find_repeats(texts), phrases.mine_phrases(texts), hard_negatives.mine_negatives(vectors, F.col("vec_id") == 0)):
        assert found.count() == 0
