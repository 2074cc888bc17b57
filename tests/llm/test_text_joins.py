"""Similarity join, benchmark passages and connected components against brute force."""

from __future__ import annotations

import random
import re

import pytest

from shelfwise.llm import jaccard_join
from shelfwise.llm.components import connected_components
from shelfwise.llm.decontamination import benchmark_overlap
from shelfwise.llm.jaccard_join import similar_text_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def _made_up_texts():
    """Invented words: copies, copies with a few words changed, shared passages, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    base, passage = [word() for _ in range(60)], [word() for _ in range(12)]
    texts = [" ".join(base), " ".join(base).upper().replace("É", "é"), "\t".join(base) + "\n"]
    for changes in [1, 1, 2, 2, 3, 4, 6]:
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    for _ in range(8):
        texts.append(" ".join([word() for _ in range(30)] + passage + [word() for _ in range(5)]))
    return [*texts, None, "", "  \n", "one two", "ONE  two", "one two three", " ".join(["same"] * 500), "x" * 50_000]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_texts_match_brute_force(spark):
    texts = _made_up_texts()
    rows = [(i + 100, t, "de") for i, t in enumerate(texts)]
    sets = {i: _shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = _roots(sets, links)
    # An extra column with the name of a result must not matter.
    got = similar_text_components(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), roots[i]) for i in sets}
    assert len(links) >= 8


@pytest.mark.parametrize("tile", [2048, 7])
def test_links_within_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(80)]
    near = [" ".join(f"x{rng.randrange(9)}" if i in at else w for i, w in enumerate(base)) for at in (rng.sample(range(80), rng.randint(0, 3)) for _ in range(40))]
    texts = [*_made_up_texts(), *near, *near[:5]]
    sets = [_shingles(t) for t in texts]
    linked = lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    want = {i: sum(i != j and bool(linked(a, b)) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similar_text_components(docs, count_links=True).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == want
    assert len({want[i] for i in range(len(texts) - 45, len(texts))}) > 5


def test_similar_texts_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert similar_text_components(nothing).count() == similar_text_components(nothing, count_links=True).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i + 1, i) for i in range(40)], [(99, i) for i in range(30)] + [(200, 201), (None, 5)]])
def test_components_match_union_find(spark, links):
    known = [x for x in links if None not in x]
    want = _roots({n for x in known for n in x}, known)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == want


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_passages_match_brute_force(spark):
    texts = _made_up_texts()
    longest = max((t for t in texts if t), key=lambda t: len(t.split()) if len(t.split()) < 100 else 0)
    items = [(1, " ".join(longest.split()[20:35]).upper()), (2, "one, TWO"), (3, None), (4, "!"), (5, "not in any text at all " * 4), (5, "same same"), (None, texts[12][40:130])]
    windows = {}
    for item, text in items:
        words = _words(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i : i + n]), set()).add("" if item is None else str(item))
    want = []
    for i, text in enumerate(texts):
        words, hit, met = _words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    met |= found
        want.append((i, len(words), len(hit), tuple(sorted(met))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r[0], r[1], r[2], tuple(r[3])) for r in got) == want
    assert sum(n > 0 for _, _, n, _ in want) >= 5
