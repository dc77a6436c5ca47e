"""Spelling variants, the filter audit and SimHash links against plain Python and SQL."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash

from aquastat.llm import simhash
from aquastat.llm.filter_audit import filter_audit
from aquastat.llm.jobs import filter_interactions, reference_sql
from aquastat.llm.simhash import simhash_components, trie_links
from aquastat.llm.spelling_variants import spelling_variants
from tests.compare import assert_same, duck


def one_apart(a, b):
    """Does one inserted, deleted or replaced character turn `a` into `b`?"""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed, n=300):
    """Made-up words with many near ones, of few letters so that equal neighbours are common."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randrange(3, 7))) for _ in range(n)}
    return {w: 3 * 5 ** draw.randrange(0, 5) + draw.randrange(3) for w in sorted(words)}


@pytest.mark.parametrize("seed", [1, 2])
def test_every_word_finds_its_neighbours_form_and_root(spark, seed):
    counts = made_up_words(seed)
    texts = [" ".join([w] * n) for w, n in counts.items()]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), min_length=3, min_count=3).collect()}
    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_apart(v, w)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            forms[w] = best
    assert got.keys() == counts.keys()
    for w, r in got.items():
        root = w
        while root in forms:
            root = forms[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (counts[w], len(near[w]), forms.get(w), counts.get(forms.get(w)), root)


def test_only_capitals_a_to_z_are_lowered(spark):
    rows = [("Étude étude ÉTUDE x-étude1étude",)]
    got = {r.word: r.n for r in spelling_variants(spark.createDataFrame(rows, "text string"), min_length=5, min_count=1).collect()}
    assert got == {"Étude": 2, "étude": 3}


def crowded_prints(n=600):
    """Made-up fingerprints in a tight cloud, with others far away."""
    draw = np.random.default_rng(5)
    centre = draw.integers(0, 2**64, dtype=np.uint64)
    cloud = [centre ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, k, dtype=np.uint64)) for k in draw.integers(1, 6, n)]
    return np.unique(np.concatenate([cloud, draw.integers(0, 2**64, 100, dtype=np.uint64), [np.uint64(0), np.uint64(2**64 - 1), np.uint64(2**63)]]))


@pytest.mark.parametrize("crowd", [100_000, 8])
def test_trie_links_connect_what_a_full_comparison_connects(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    prints = crowded_prints()

    def groups(links):
        labels = np.arange(len(prints))
        return simhash.merge(labels, *links) if len(links[0]) else labels

    every = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1))
    rows = trie_links(spark.createDataFrame([(int(p),) for p in prints.astype(np.int64)], "print long")).collect()
    found = [np.searchsorted(prints, np.array([r[k] for r in rows], np.int64).astype(np.uint64)) for k in (0, 1)]
    assert np.array_equal(groups(found), groups(every))


def test_fingerprints_follow_their_definition(spark):
    texts = ["One two  three\nfour FIVE", "one two three four five", "a b", "", None, "É two three four", " ".join(f"w{k % 700}" for k in range(9000))]
    got = {r.doc_id: r for r in simhash_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert int(got[k].fingerprint, 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert (got[1].component_id, got[4].component_id) == (0, 3)


def test_filters_are_counted_in_every_order(spark):
    """Replays all orders of the filters document by document."""
    draw = random.Random(6)
    parts = ["Word ", "word ", "CAPITALS ", "& ", *(f"w{k} " for k in range(12))]
    texts = ["".join(draw.choices(parts, k=draw.choice([0, 3, 150, 260]))) for _ in range(60)]
    texts += draw.choices(texts, k=30) + [None, ""]
    marks = [(k, draw.randrange(2), draw.randrange(2)) for k in range(0, len(texts), 2)]
    fails = []
    for k, text in enumerate(texts):
        text = text or ""
        words = text.split()
        rules = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in [t or "" for t in texts[:k]],
        }
        fails.append({f for f, failed in rules.items() if failed})
    good, toxic = ({k for k, *m in marks if m[i]} for i in (0, 1))
    want, removals = {}, Counter()
    for order in permutations("ABCDE"):
        kept = set(range(len(texts)))
        for step, f in enumerate(order, 1):
            failing = {k for k in range(len(texts)) if f in fails[k]}
            gone, again = failing & kept, failing - kept
            kept -= gone
            removals[f] += len(gone)
            want["".join(order), step] = [len(kept), len(gone), len(again), sum(s == {f} for s in fails), len(gone & good), len(gone & toxic)]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = filter_audit(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == 600 and {r.part for r in rows} == {""}
    for r in rows:
        assert list(r)[3:9] == want[r.filter_order, r.step] and r.shapley == removals[r.filter_order[r.step - 1]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filter_interactions_match_their_sql(spark, tables_root, scale):
    folder = os.path.join(tables_root, scale)
    con = duck(folder)
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    assert_same(filter_interactions(spark, folder), con, reference_sql("filter_interactions"))
