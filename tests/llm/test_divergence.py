"""Source divergence against plain loops. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from riskfold.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _brute_force(rows, least):
    groups, seen = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    order = lambda r: (-r[1], r[0].encode())
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= least]
        own = {s: n for (g, s), n in groups.items() if g == lang}

        def prices(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        price = {s: prices(n) for s, n in own.items()}
        whole = prices(sum(own.values(), collections.Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in own:
            pairs = [(o, sum(f(price[s][t], price[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, f(price[s][t], whole[t])) for t in kept if own[s][t] and price[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs, key=order)), ("term", sorted(terms, key=order)[:10])):
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "aéßz" for b in "bcd日" for c in "xyzw"]
    out = []
    for i in range(400):
        source = f"s{min(rng.randrange(30), 11)}"
        start = 4 * int(source[1:])
        text = "".join(rng.choice(words[start : start + 20]) + rng.choice([" ", "-", "1", "\n", "."]) for _ in range(rng.randint(0, 40)))
        out.append((text.upper() if i % 7 == 0 else text, rng.choice(["en", "en", "de"]), source))
    return [*out, (None, "en", "quiet"), ("", "xx", "a"), ("rare", "xx", "b"), ("word " * 50_000, "en", None), ("bdx bdx", None, None), ("bdx", None, ""), out[0], out[0]]


@pytest.mark.parametrize(("cells", "sources"), [(divergence.TILE_CELLS, divergence.TILE_SOURCES), (40, 5)])
def test_divergence_equals_brute_force(spark, rows, monkeypatch, cells, sources):
    monkeypatch.setattr(divergence, "TILE_CELLS", cells)
    monkeypatch.setattr(divergence, "TILE_SOURCES", sources)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, value string").repartition(6)
    assert sorted(tuple(r) for r in divergence.source_divergence(documents).collect()) == _brute_force(rows, 10)


def test_empty_quadrants_are_priced_whole():
    rng = np.random.default_rng(0)
    rows, columns = 37, 300
    matrix = np.where(rng.random((rows, columns)) < 0.02, rng.integers(5, 10**9, (rows, columns)), 0)
    blank = rng.integers(1, 1000, rows)
    r, c = np.nonzero(matrix)
    tree = divergence.CountTree(r, c, matrix[r, c], blank, 6)
    full = np.where(matrix > 0, matrix, blank[:, None])
    want = divergence.difference(full[:, None, :], full[None, :, :]).sum(axis=2)
    got = divergence.compare_rows(tree, tree, columns)
    upper = np.triu_indices(rows, 1)
    assert (got[upper] == want[upper]).all()


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
