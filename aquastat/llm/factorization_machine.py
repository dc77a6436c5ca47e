"""Toxicity scores from a factorization machine over hashed terms.

A linear model gives every term one weight, so it can't tell a mention of a
group from an insult aimed at that group. A factorization machine also gives
every term a short vector, and each pair of terms that meet in a document adds
the product of their vectors. The model is fitted on a bounded sample of
labelled documents; every document is then scored where it lies.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquastat.llm.text_arrays import LOWER, blocks, text_buffer, word_bounds, word_hashes
from aquastat.session import ship_package

SLOTS = 1 << 18  # hashed terms
FACTORS = 8
MAX_TRAINING_ROWS = 20_000
MIN_DOCS = 3  # documents of the sample that must hold a term
CHANCE = 3.0  # standard deviations that chance explains among this many terms
PAIR_TERMS = 1024  # most widespread terms, of which pairs are counted
PAIR_CHANCE = 6.0  # standard deviations that chance explains among their pairs

# Terms are runs of ASCII letters and digits and of all other letters.
_APART = np.ones(256, bool)
_APART[128:] = _APART[48:58] = _APART[65:91] = _APART[97:123] = False


def hashed_terms(column: pa.Array):
    """Yields, block by block, the distinct terms of each text: (term slots, terms before each text)."""
    data, offsets = text_buffer(column)
    for i, j in blocks(offsets):
        text, ends = LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
        starts, stops, before = word_bounds(text, ends, _APART)
        slots = (word_hashes(text, starts, stops) % np.uint64(SLOTS)).astype(np.int64)
        document = np.repeat(np.arange(j - i), np.diff(before))
        pairs = np.unique(document * SLOTS + slots)
        yield (pairs % SLOTS).astype(np.int32), np.searchsorted(pairs, np.arange(j - i + 1) * SLOTS)


@dataclass
class FactorizationMachine:
    bias: float
    slots: np.ndarray  # the terms that the model knows, as sorted slots
    scale: np.ndarray  # how much each of them counts
    weight: np.ndarray
    vector: np.ndarray  # FACTORS for each

    def known(self, terms: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `slots` of the known ones among the terms of some documents, and how many come before each document."""
        at = np.minimum(np.searchsorted(self.slots, terms), max(len(self.slots) - 1, 0))
        found = self.slots[at] == terms if len(self.slots) else np.zeros(len(terms), bool)
        return at[found], np.concatenate([[0], np.cumsum(found)])[before]

    def logits(self, terms: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self.forward(*self.known(terms, before))[0]

    def forward(self, places: np.ndarray, before: np.ndarray):
        """Scores of documents, and the sums that the gradient needs too."""
        n = len(before) - 1
        owner = np.repeat(np.arange(n), np.diff(before))
        x = self.scale[places]
        v = self.vector[places] * x[:, None]
        total = np.concatenate([np.zeros((1, FACTORS)), np.cumsum(v, 0)])
        sums = total[before[1:]] - total[before[:-1]]
        squares = np.bincount(owner, (v * v).sum(1), n)
        logits = self.bias + np.bincount(owner, self.weight[places] * x, n) + 0.5 * ((sums * sums).sum(1) - squares)
        return logits, (owner, x, v, sums)


def _departure(toxic_with: np.ndarray, docs_with: np.ndarray, share: float, n: int) -> np.ndarray:
    """By how many standard deviations a count of toxic documents departs from what chance gives."""
    spread = docs_with * share * (1 - share) * (1 - docs_with / max(n, 1))
    return np.abs(toxic_with - share * docs_with) / np.sqrt(np.maximum(spread, 1e-9))


def _telling_pairs(terms: list[np.ndarray], labels: np.ndarray, docs_with: np.ndarray, share: float) -> np.ndarray:
    """For each slot, the greatest departure of any pair that it forms with another of the most widespread terms."""
    widespread = np.sort(np.argsort(-docs_with, kind="stable")[:PAIR_TERMS])
    place = np.full(SLOTS, -1)
    place[widespread] = np.arange(len(widespread))
    together, toxic = np.zeros((2, len(widespread), len(widespread)), np.float32)
    for at in range(0, len(terms), 1000):
        has = np.zeros((len(terms[at : at + 1000]), len(widespread)), np.float32)
        for row, t in zip(has, terms[at : at + 1000]):
            row[place[t][place[t] >= 0]] = 1
        together += has.T @ has
        bad = has[labels[at : at + 1000] > 0]
        toxic += bad.T @ bad
    departure = np.where(together >= MIN_DOCS, _departure(toxic, together, share, len(terms)), 0.0)
    np.fill_diagonal(departure, 0)
    best = np.zeros(SLOTS)
    best[widespread] = departure.max(1, initial=0)
    return best


def fit(
    terms: list[np.ndarray], labels: np.ndarray, epochs: int = 15, rate: float = 0.1, penalty: float = 1e-5, seed: int = 11
) -> FactorizationMachine:
    """Fits by AdaGrad on the logistic loss, in seeded random batches.

    Terms count by how far their spread over the two classes departs from
    chance, by themselves or together with another term. What chance explains
    counts nothing, which keeps the many rare words of a small sample from
    being learned by heart.
    """
    random = np.random.default_rng(seed)
    none = [np.zeros(0, np.int64)]
    docs_with = np.bincount(np.concatenate(terms or none), minlength=SLOTS)
    toxic_with = np.bincount(np.concatenate([t for t, y in zip(terms, labels) if y > 0] or none), minlength=SLOTS)
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    alone = _departure(toxic_with, docs_with, share, len(terms)) - CHANCE
    # A term that tells by itself makes all its pairs tell, so pairs are counted among the others.
    paired = _telling_pairs(terms, labels, np.where(alone > 0, 0, docs_with), share) - PAIR_CHANCE
    scale = np.where(docs_with >= MIN_DOCS, np.clip(np.maximum(alone, paired), 0, 1), 0.0)
    slots = np.flatnonzero(scale)
    model = FactorizationMachine(
        float(np.log(share / (1 - share))), slots, scale[slots], np.zeros(len(slots)), random.normal(0, 0.01, (SLOTS, FACTORS))[slots]
    )
    places = [model.known(t, np.array([0, len(t)]))[0] for t in terms]
    seen_w, seen_v, seen_b = np.full(len(slots), 1e-6), np.full((len(slots), FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(places))
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            here = np.concatenate([places[r] for r in rows])
            logits, (owner, x, v, sums) = model.forward(here, np.concatenate([[0], np.cumsum([len(places[r]) for r in rows])]))
            error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels[rows]) / len(rows)
            used, which = np.unique(here, return_inverse=True)
            pull = error[owner] * x
            grad_w = np.bincount(which, pull, len(used)) + penalty * model.weight[used]
            each = pull[:, None] * (sums[owner] - v)
            grad_v = np.stack([np.bincount(which, each[:, f], len(used)) for f in range(FACTORS)], 1) + penalty * model.vector[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            seen_b += error.sum() ** 2
            model.weight[used] -= rate * 5 * grad_w / np.sqrt(seen_w[used])
            model.vector[used] -= rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic", max_labels: int = MAX_TRAINING_ROWS
) -> FactorizationMachine:
    """Fits the model on at most `max_labels` labels (doc_id, label), taken by a hash of the id.

    Labels that are null or whose document is missing are left out; a document
    that is labelled or listed twice counts twice. With no labels, or only one
    class, the model gives every text the same score.
    """
    ship_package(docs.sparkSession)

    def extract(batches):
        for batch in batches:
            found = [terms[before[k] : before[k + 1]] for terms, before in hashed_terms(batch.column("text")) for k in range(len(before) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("label")], ["terms", "label"])

    sample = (
        labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
        .where("label is not null and labelled is not null")
        .orderBy(F.xxhash64("labelled"), "label")
        .limit(max_labels)
    )
    def train(batches):
        found = pa.Table.from_batches(batches, pa.schema([("terms", pa.list_(pa.int32())), ("label", pa.int32())])).combine_chunks()
        lists, given = found.column("terms").combine_chunks(), found.column("label").to_numpy()
        bounds, values = np.asarray(lists.offsets), np.asarray(lists.values, np.int64)
        terms = [values[a:b] for a, b in zip(bounds, bounds[1:])]
        order = sorted(range(len(terms)), key=lambda k: (terms[k].tobytes(), given[k]))  # the same on every run
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit([terms[k] for k in order], given[order].astype(float)))]})

    # The sample is bounded, so it goes to the documents and not the other way
    # round, and one task can hold its terms. Only the model comes to the driver.
    model = (
        docs.select(F.col(doc_id).alias("labelled"), F.col(text).alias("text"))
        .join(F.broadcast(sample), "labelled")
        .select("text", "label")
        .mapInArrow(extract, "terms array<int>, label int")
        .repartition(1)
        .mapInArrow(train, "model binary")
        .first()
    )
    return pickle.loads(model[0]) if model else fit([], np.zeros(0))


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """All rows of `docs` with `score`, from 0 to 1; higher means toxic likelier.

    A text without known terms, an empty or a null one scores what the model
    gives to no evidence. Repeated rows score alike. An input column named score
    is replaced. An empty table gives an empty table.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # no larger than SLOTS and FACTORS allow

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.logits(terms, before) for terms, before in hashed_terms(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -50, 50))) if parts else np.zeros(0))

    return docs.withColumn("score", score(F.col(text)))
