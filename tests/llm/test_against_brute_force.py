"""Corpus operators against plain Python on small made-up documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquastat.llm import katz_backoff, shared_windows
from aquastat.llm.curriculum import SCHEDULES, curriculum_mix, due_moment, training_copies
from aquastat.llm.dart_minhash import dart_signatures, near_duplicates
from aquastat.llm.factorization_machine import fit
from aquastat.llm.histogram_packing import pack_documents
from aquastat.llm.jobs import vocabulary_file
from aquastat.llm.katz_backoff import good_turing, katz_scores
from aquastat.llm.line_frequency import line_frequency_rules
from aquastat.llm.radix_dedup import radix_groups
from aquastat.llm.suffix_buckets import remove_repeated_bytes
from aquastat.llm.suffix_trees import deep_nodes, prefix_groups, remove_repeated_passages
from aquastat.llm.tables import staged
from aquastat.llm.token_matrices import best_fit_decreasing, packed_matrices


def corpus(seed=3, n=60):
    """Random texts from few words, with shared passages, copies and edited copies."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = [draw.choice(words) for _ in range(60)]
    texts = []
    for _ in range(n):
        own = [draw.choice(words) for _ in range(draw.randrange(0, 160))]
        kind = draw.random()
        if kind < 0.3:
            at = draw.randrange(0, 20)
            own[5:5] = passage[at : at + draw.randrange(10, 40)]
        elif kind < 0.5 and texts:
            own = draw.choice(texts).split()
            if own and kind < 0.4:
                own[draw.randrange(len(own))] = "edited"
        texts.append(" ".join(own))
    return texts


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("host"))


def expected_removal(units, length):
    windows = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    gone = []
    for u in units:
        marks = [False] * len(u)
        for i in range(len(u) - length + 1):
            if windows[tuple(u[i : i + length])] > 1:
                marks[i : i + length] = [True] * length
        gone.append(marks)
    return gone


@pytest.mark.parametrize("crowd", [100_000, 3])
def test_repeated_passages_and_bytes_go_and_nothing_else(spark, monkeypatch, crowd):
    monkeypatch.setattr(shared_windows, "CROWD", crowd)
    texts = corpus()
    docs = frame(spark, texts)
    words = [t.split() for t in texts]
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, length=12).collect()}
    for k, gone in enumerate(expected_removal(words, 12)):
        assert rows[k].kept_text == " ".join(w for w, g in zip(words[k], gone) if not g)
        assert rows[k].n_removed == sum(gone)
    raw = [t.encode() for t in texts]
    rows = {r.doc_id: r for r in remove_repeated_bytes(docs, length=50).collect()}
    for k, gone in enumerate(expected_removal(raw, 50)):
        assert bytes(rows[k].kept_bytes) == bytes(b for b, g in zip(raw[k], gone) if not g)
        assert rows[k].n_spans == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_prefix_groups_split_by_prefix_and_keep_every_suffix():
    words = np.random.default_rng(1).integers(1, 4, 500)
    suffixes = np.arange(480)
    groups = list(prefix_groups(words, suffixes, 6, limit=20))
    assert sorted(np.concatenate(groups)) == suffixes.tolist()
    owner = {}
    for g, group in enumerate(groups):
        for s in group:
            assert owner.setdefault(tuple(words[s : s + 6]), g) == g
    leaves, node = deep_nodes(words, suffixes, 6)
    times = Counter(tuple(words[s : s + 6]) for s in suffixes)
    assert all((n >= 0) == (times[tuple(words[s : s + 6])] > 1) for s, n in zip(leaves, node))


def test_exact_copies_keep_the_largest_id(spark):
    texts = corpus() + ["x" * 5000, "x" * 5000, "x" * 4999 + "y", "", ""]
    for r in radix_groups(frame(spark, texts)).collect():
        same = [k for k, t in enumerate(texts) if t == r.text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def linked_groups(texts):
    """The smallest index in each text's group, where links need four fifths of the five-word shingles."""
    sets = [set(zip(*[t.split()[i:] for i in range(5)])) or {t} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if texts[a] == texts[b] or (texts[a] and texts[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_near_duplicate_classes_are_the_linked_groups(spark):
    texts = corpus(5, 90)
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == dict(enumerate(linked_groups(texts)))


def family(seed, n=250):
    """Versions of one text, many of them just too different from it: words replaced, cut or put in, ends cut off, versions of versions."""
    draw = random.Random(seed)
    texts = [[f"w{draw.randrange(5000)}" for _ in range(150)]]
    for _ in range(n):
        words = list(texts[0] if draw.random() < 0.7 else draw.choice(texts))
        for _ in range(draw.randrange(1, 6)):
            at, size = draw.randrange(len(words)), draw.choice([1, 1, 1, 12])
            words[at : at + draw.choice([0, 1, size])] = [f"w{draw.randrange(5000)}"] * draw.randrange(2)
        texts.append(words[: draw.choice([None, None, -15])])
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("seed", [1, 2])
def test_links_between_versions_far_from_the_common_original_are_found(spark, seed):
    texts = family(seed)
    groups = linked_groups(texts)
    assert len(set(groups)) > 20 and max(Counter(groups).values()) > 50
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == dict(enumerate(groups))


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    elements = np.arange(1, 301, dtype=np.uint64)
    a, b = np.where(elements < 250, 2.5, 0.0), np.where(elements > 50, 1.5, 0.0)
    use = [np.flatnonzero(x) for x in (a, b)]
    signs = dart_signatures(
        np.concatenate([elements[u] for u in use]), np.concatenate([a[use[0]], b[use[1]]]), np.array([0, len(use[0]), len(use[0]) + len(use[1])]), 4000
    )
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def backoff_scores(texts):
    """log10 of each text's probability under a backoff model of all of them, with every word's own pairs."""
    sequences = [[*t.split(), "END"] for t in texts]
    words = Counter(w for s in sequences for w in s)
    pairs = Counter(p for s in sequences for p in zip(["START", *s], s))
    kept = lambda n, factors: n * factors[min(n, len(factors) - 1)]
    total, factors, pair_factors = sum(words.values()), *(good_turing(Counter(c.values())) for c in (words, pairs))
    given = sum(kept(n, factors) for n in words.values())
    unseen = max(1 - given / total, 0.5 / (total + 1))
    lower = {w: (1 - unseen) * kept(n, factors) / given for w, n in words.items()}
    after = {}
    for (first, second), n in pairs.items():
        after.setdefault(first, {})[second] = n
    probability = {}
    for first, seen in after.items():
        n, mass = sum(seen.values()), sum(kept(k, pair_factors) for k in seen.values())
        n = n if n - mass > 1e-9 else mass + 0.5
        backoff = (1 - mass / n) / (1 - sum(lower[w] for w in seen))
        probability[first] = {w: kept(seen[w], pair_factors) / n if w in seen else backoff * lower[w] for w in words}
        assert abs(sum(probability[first].values()) + backoff * unseen - 1) < 1e-9
    return lambda text: sum(np.log10(probability[a][b]) for a, b in zip(["START", *text.split()], [*text.split(), "END"]))


def test_tables_answer_blocks_of_documents_at_once(spark, monkeypatch):
    """More tables must not mean more rows for every document."""
    kept = {}

    def keep(df, job):
        kept[job] = df
        return staged(df, job)

    monkeypatch.setattr(katz_backoff, "staged", keep)
    monkeypatch.setattr(katz_backoff, "TOKENS_PER_TABLE", 200)
    docs = frame(spark, corpus()).coalesce(1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        katz_scores(docs, F.lit(True), head=40)
        assert len(kept["scores"].collect()) == 60
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    made, nodes = [], [kept["scores"]._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "MapInArrow":
            made.append(node.metrics().apply("pythonNumRowsReceived").value())
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    assert len(made) >= 4 and 60 <= max(made) < 1000


@pytest.mark.parametrize("head", [0, 40, katz_backoff.HEAD])
def test_every_word_has_its_own_pairs_however_few_words_are_frequent(spark, head):
    texts = corpus()
    held_out = [" ".join(reversed(t.split())) for t in texts[:20]]
    score = backoff_scores(texts)
    docs = frame(spark, texts + held_out)
    rows = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") < len(texts), head=head).collect()}
    for k, text in enumerate(texts + held_out):
        assert np.isclose(rows[k].score, score(text)) and rows[k].n_known == rows[k].n_tokens == len(text.split()) + 1


def test_good_turing_matches_the_textbook_formula():
    types = {1: 1000, 2: 400, 3: 200, 4: 120, 5: 80, 6: 55}
    common = 6 * 55 / 1000
    assert np.isclose(good_turing(types)[2], (3 * 200 / (2 * 400) - common) / (1 - common))


def test_due_moment_inverts_the_schedule(spark):
    for schedule in SCHEDULES:
        ts, ws = zip(*schedule)
        grid = np.linspace(0, 1, 20001)
        area = np.concatenate([[0], np.cumsum((np.interp(grid[1:], ts, ws) + np.interp(grid[:-1], ts, ws)) / 2)])
        rows = spark.range(11).select((F.col("id") / 10).alias("s"), due_moment(F.col("id") / 10, schedule).alias("t")).collect()
        for r in rows:
            assert abs(r.t - np.interp(r.s, area / area[-1], grid)) < 1e-3


def test_every_source_meets_its_target(spark):
    docs = frame(spark, corpus()).withColumn("source", F.when(F.col("doc_id") < 30, "a").when(F.col("doc_id") < 35, "b").otherwise("c"))
    mixed = curriculum_mix(docs)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 0.5 and r.target <= 2 * r["size"] + 1e-6
    assert mixed.where("taken > 2 * size").count() == 0
    assert training_copies(mixed).columns == docs.columns


def test_line_rules_remove_boilerplate_and_keep_the_rest(spark):
    rows = [" ".join(chr(97 + k) * (i + 1) for i in range(60)) + "\nClick  here to 12 subscribe" for k in range(20)]
    rows.append("\n".join(["click here to 7 subscribe"] * 30 + ["a b c " * 20]))
    out = {r.doc_id: r for r in line_frequency_rules(frame(spark, rows)).collect()}
    assert all(out[k].kept and out[k].clean_text == rows[k].split("\n")[0] and out[k].n_boilerplate_words == 5 for k in range(20))
    assert not out[20].kept and out[20].n_dup_lines == 29


def test_a_footer_is_boilerplate_however_large_its_host_is(spark):
    spell = lambda n: "".join("abcdefghij"[int(d)] for d in str(n))
    rows = [" ".join(f"{spell(k)}x{spell(i)}" for i in range(60)) + ("\nall rights reserved" if k < 11 else "\nseen in ten" if k < 21 else "") for k in range(400)]
    out = {r.doc_id: r for r in line_frequency_rules(frame(spark, rows)).collect()}
    assert [out[k].n_boilerplate_words for k in range(400)] == [3] * 11 + [0] * 389
    assert all(out[k].kept for k in range(400))


def test_packed_tokens_give_every_document_back(spark):
    from tokenizers import Tokenizer

    texts = corpus() + ["long " * 300]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    want = {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    found = {k: {} for k in want}
    for r in packed_matrices(frame(spark, texts), vocabulary_file(), capacity=256).collect():
        ids = np.frombuffer(r.input_ids, "<u4")
        assert len(ids) == 256
        for a, b, doc, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_starts):
            found[doc][start] = ids[a:b].tolist()
            assert np.frombuffer(r.position_ids, "<u2")[a:b].tolist() == list(range(b - a))
    assert {k: sum((v[s] for s in sorted(v)), []) for k, v in found.items()} == want
    pieces = pack_documents(frame(spark, texts), vocabulary_file(), capacity=256).collect()
    assert Counter(p.doc_id for p in pieces) == {k: -(-len(v) // 256) for k, v in want.items()}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.05 * sum(map(len, want.values())) / 256 + 1


def test_best_fit_puts_each_piece_where_it_leaves_least_room():
    lengths, capacity = np.random.default_rng(2).integers(1, 101, 300), 100
    rooms, want = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[piece]]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - lengths[piece])
    want = sorted(rooms)
    got = sorted(capacity - lengths[s].sum() for s in best_fit_decreasing(lengths, capacity))
    assert got == want


@pytest.mark.parametrize("toxic", [lambda insult, group: insult and group, lambda insult, group: insult == group])
def test_the_machine_learns_what_only_pairs_tell(toxic):
    """An insult (1) or a group (2) alone is fine; in the second case neither says anything by itself."""
    draw = np.random.default_rng(4)
    terms, labels = [], []
    for _ in range(2000):
        has = draw.random(2) < 0.5
        terms.append(np.unique(np.concatenate([np.array([1, 2])[has], draw.integers(10, 2000, 20)])))
        labels.append(float(toxic(*has)))
    model = fit(terms[:1500], np.array(labels[:1500]))
    held = terms[1500:]
    scores = model.logits(np.concatenate(held), np.concatenate([[0], np.cumsum([len(t) for t in held])]))
    assert ((scores > 0) == (np.array(labels[1500:]) > 0)).mean() > 0.97
