"""Repeated passages, conversation prefixes and whitened embeddings against plain versions. All texts are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendhouse.llm import prefix_trie, repeated_passages, tables, whitening


def covered(texts, length):
    """What is left of each text, and how many runs of bytes go, by looking at every string."""
    seen = defaultdict(int)
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] += 1
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield (bytes(c for c, x in zip(text, gone) if not x), bytes(gone).replace(b"\0", b" ").split().__len__())


@pytest.mark.parametrize("length", [64, 200])
def test_repeated_passages(spark, length, monkeypatch):
    rng = random.Random(length)
    words = [rng.choice(["ä", "é", "x"]) + f"{k}" for k in range(500)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage, page = text(60), text(300)
    texts = [None, "", "short", page, page, page.replace(words[3], "edit"), passage, "-" * 900, "-" * 900 + "=", "ab" * 300]
    texts += [f"{text(rng.randint(0, 40))} {passage} {text(rng.randint(0, 40))}" for _ in range(40)]
    texts += [passage[k:] + passage[:k] for k in (1, 50, 99)] + [f"{passage} {text(9)} {passage}", text(8000), "é" * 150]
    texts += [page[:k] + text(30) + page[k + 200:] for k in range(0, 900, 150)]
    rows = [(k, value, "r", 1, "p") for k, value in enumerate(texts)] + [(None, passage, "r", 1, "p"), (3, page, "r", 1, "p")]
    docs = tables.stored(spark.createDataFrame(rows, "doc_id long, text string, row string, at int, piece string"), "passages").repartition(5)
    found = repeated_passages.cut_repeats(docs, length).collect()
    expected = list(covered([(row[1] or "").encode() for row in rows], length))
    assert sorted(((r.doc_id, bytes(r.kept), len(r.removed)) for r in found), key=str) == sorted(
        ((row[0], *own) for row, own in zip(rows, expected)), key=str)
    assert all(r.n_bytes == len(r.kept) + r.n_removed for r in found)
    assert repeated_passages.cut_repeats(docs.limit(0), length).count() == 0


def test_panel_columns():
    """The column index finds the same repeats as comparing all rows, pads never among them."""
    rng = np.random.default_rng(3)
    panel = rng.choice(np.array([97, 98, repeated_passages.PAD], np.uint8), (60, 40), p=[0.7, 0.27, 0.03])
    panel[30:50] = panel[:20]
    panel[30:50, rng.integers(0, 40, 20)] = 99
    found = repeated_passages.repeated_columns(panel, 6)
    for row in range(60):
        for column in range(35):
            own = panel[row, column:column + 6]
            same = (panel[:, column:column + 6] == own).all(axis=1).sum() > 1 and repeated_passages.PAD not in own
            assert found[row, column] == same


def plain_trie(conversations):
    members, below, totals, rows = defaultdict(list), defaultdict(list), {}, []
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    for prefix in members:
        if prefix:
            below[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        own, children = members[prefix], below[prefix]
        leaves = sum(totals[x][0] for x in children) or 1
        saved = sum(totals[x][1] for x in children) + ((len(own) - 1) * len(prefix[-1][1]) if prefix else 0)
        totals[prefix] = leaves, saved
        ends = ",".join(str(i) for i, last in sorted(own) if last)
        rows.append((min(own)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(own), len(children), leaves,
                     saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [3, 40, 10_000])
def test_prefix_trie(spark, shard_turns):
    rng = random.Random(1)
    conversations = [(0, []), (1, None), (12, [("user", None), (None, "b")]), (2, [("user", ""), ("", "b")]), (7, [("a", "bc"), ("ab", "c")])]
    conversations += [(100 + k, [(rng.choice("ua"), rng.choice(["hi", "so é", ""])) for _ in range(rng.randint(0, 6))]) for k in range(150)]
    conversations += [(1000 - k, [("u", "same")] * 3) for k in range(60)] + [(5, [("u", "deep")] * 70), (5, [("u", "deep")] * 70)]
    table = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role: string, text: string>>")
    found = prefix_trie.prefix_trie(table.withColumn("path", F.lit(1)).repartition(4), shard_turns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(conversations), key=str)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 3)) @ rng.normal(size=(3, 6))).astype(np.float32).tolist()
    rows = [(k, v, 0) for k, v in enumerate(vectors)] + [(0, vectors[0], 0)] * 50 + [(None, vectors[1], 0)]
    odd = [(900, None, 0), (901, [None] * 6, 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] + [0.0] * 5, 0), (904, [1.0], 0), (905, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, x int")
    found = whitening.whiten(table, 3).toPandas()
    x = np.floor(256 * np.array([row[1] for row in rows])).astype(int)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    away = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 3 * len(rows) and set(found["n"]) == {len(distinct)} and found["identity_error"].max() < 1e-9
    for component in (1, 2, 3):
        own = found[found["component"] == component].set_index("vec_id")
        own = own[own.index.notna()]
        for k in (0, 3, 150):
            value = own.loc[[k]].iloc[0]
            assert abs(value["whitened"]) == pytest.approx(abs(white[k, component - 1]), abs=1e-9) and value["deviation"] == away[k]
        assert own["explained"].iloc[0] == pytest.approx(values[-component] / values.sum())
    for empty in (table.limit(0), table.where("vec_id >= 900"), table.where("vec_id = 7")):
        assert whitening.whiten(empty).count() == 0


def test_factors():
    rng = np.random.default_rng(4)
    for size, rank in ((1, 1), (5, 5), (8, 3)):
        part = rng.normal(size=(size, rank))
        factor = whitening.pivoted_cholesky(part @ part.T)
        turned = whitening.orthogonal_columns(factor)
        assert factor.shape == (size, rank) and np.allclose(turned @ turned.T, part @ part.T)
        gram = turned.T @ turned
        assert np.allclose(gram, np.diag(np.diag(gram))) and (np.diff(np.diag(gram)) <= 0).all()
