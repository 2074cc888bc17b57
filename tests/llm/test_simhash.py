"""Fingerprints and their groups against a direct computation of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import simhash
from shelfwise.llm.simhash import near_duplicate_groups


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def _plain_groups(prints):
    """The smallest id of every id's group, by flooding."""
    ids, group = sorted(prints), {}
    for start in ids:
        todo = [start] if start not in group else []
        while todo:
            at = todo.pop()
            group[at] = start
            todo += [i for i in ids if i not in group and i not in todo and (prints[at] ^ prints[i]).bit_count() <= 2]
    return group


def _texts():
    """Invented words: copies with a changed word or none, and odd texts."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(500)}é" for _ in range(150)]
    texts = [" ".join(base), "\n".join(base).upper().replace("É", "é")]
    for _ in range(60):
        copy = list(base)
        copy[rng.randrange(150)] = f"Other{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"v{rng.randrange(900)}" for _ in range(30)) for _ in range(40)]
    return [*texts, None, "", " \t\n", "one", "ONE", "one two", "a b c", "same " * 40, "z" * 100_000, "word " * 30_000]


@pytest.mark.parametrize("many", [64, 1])
def test_groups_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(simhash, "MANY", many)
    texts = _texts()
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = _plain_groups(prints)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len({prints[i] for i, g in groups.items() if g == 0}) > 5


@pytest.mark.parametrize("many", [64, 0])
def test_links_of_close_fingerprints(spark, monkeypatch, many):
    """Fingerprints one, two and three bits apart, in all blocks."""
    monkeypatch.setattr(simhash, "MANY", many)
    rng = random.Random(9)
    known = {rng.getrandbits(64) for _ in range(20)}
    for start in list(known):
        for bits in (1, 2, 2, 3, 3):
            known.add(start ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [f - (1 << 64) if f >> 63 else f for f in known]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, **_: docs.select("doc_id", F.col("text").cast("long").alias("fingerprint")))
    docs = spark.createDataFrame([(i, str(f)) for i, f in enumerate(signed)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert got == _plain_groups(dict(enumerate(known)))


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "x y z"), (None, "only here"), (5, "a b c d")], "doc_id long, text string")
    assert sorted(near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=str) == sorted([(None, 5), (5, 5), (5, 5), (None, None), (5, 5)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
