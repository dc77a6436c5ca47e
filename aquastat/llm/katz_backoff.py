"""Language-model scores from a Katz backoff model with Good-Turing discounts.

The probability of a word after another one comes from how often the pair was
seen in training. Low counts are discounted by Good-Turing, and what that frees
goes to the words never seen there, by their own frequency, with a weight that
makes every distribution sum to exactly one. Every word of the training text has
its own pairs, however rare it is. All words that training never saw together
count as one further word.

Word and pair counts grow with the corpus. They lie in tables partitioned by a hash
of the word or pair, and documents send what they want to know to these tables;
nothing of that size is broadcast. What every task gets is bounded by HEAD: the most
frequent words with their counts and backoff weights. This only saves traffic:
very frequent words never travel, pairs of two of them have short numbers, and no
task gathers all pairs of one word. Scores don't depend on HEAD.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from aquastat.llm.tables import batches_of, staged
from aquastat.llm.text_arrays import LOWER, blocks, mix, text_buffer, word_bounds, word_hashes
from aquastat.session import ship_package

HEAD = 1 << 18
GOOD_TURING_UP_TO = 5
TOKENS_PER_TABLE = 2_000_000
MIN_TABLES = 8
END = np.uint64(1)
PACKING = pa.Codec("zstd", 1)
RARE = 1 << 62  # words outside the most frequent ones have numbers from here on


def tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for every token (words in lower case, then one end per text), and where each text starts."""
    text = LOWER[data]
    starts, stops, before = word_bounds(text, ends)
    codes = np.insert(word_hashes(text, starts, stops), before[1:], END)
    return codes, before + np.arange(len(before))


def good_turing(types: dict[int, int], up_to: int = GOOD_TURING_UP_TO) -> np.ndarray:
    """Discount factor for each count from 0 to `up_to` + 1; larger counts keep theirs.

    `types[r]` is the number of different events seen r times. Where small counts
    are too irregular for Good-Turing, a count of r gives up half an observation.
    """
    n = [types.get(r, 0) for r in range(up_to + 2)]
    factors = np.ones(up_to + 2)
    common = (up_to + 1) * n[up_to + 1] / n[1] if n[1] else 1.0
    for r in range(1, up_to + 1):
        good = n[r] and n[r + 1] and common < 1
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if good else 0.0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


@dataclass
class KatzModel:
    """What every task knows: words by code, and their numbers by place."""

    codes: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    total: int  # N
    types: int  # V
    discount: np.ndarray  # of words
    unseen_mass: float = 0.0
    pair_discount: np.ndarray = field(default_factory=lambda: np.ones(1))
    history: np.ndarray = field(default_factory=lambda: np.ones(1))  # how often each word was followed by any
    backoff: np.ndarray = field(default_factory=lambda: np.ones(1))
    tables: int = MIN_TABLES

    @property
    def start(self) -> int:
        """The number of what stands before the first word."""
        return len(self.codes)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """A frequent word's place, or a number from RARE on that is made from the word's hash."""
        rare = (codes >> np.uint64(2)).astype(np.int64) | RARE
        if not len(self.codes):
            return rare
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, rare)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Discounted probability of words seen `counts` times; all unseen words share one."""
        factor = self.discount[np.minimum(counts, len(self.discount) - 1)]
        return np.where(counts > 0, factor * counts / max(self.total, 1), self.unseen_mass)

    def lower(self) -> np.ndarray:
        """Probability of every frequent word."""
        return self.word_probability(self.counts)

    def steps(self, codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every token, the number of the word before it and its own."""
        second = self.numbers(codes)
        first = np.concatenate([[self.start], second[:-1]])
        first[before[:-1]] = self.start
        return first, second

    @property
    def word_tables(self) -> int:
        return max(MIN_TABLES, self.tables // 4)


def _table_of(keys: np.ndarray, tables: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(tables)).astype(np.int64)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mix(mix(first.view(np.uint64)) + second.view(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _planes(values: np.ndarray, width: int) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first, because the higher ones are nearly all alike."""
    planes = np.ascontiguousarray(values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return len(values).to_bytes(8, "little") + PACKING.compress(planes.tobytes(), asbytes=True)


def _numbers(packed: bytes, width: int) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    flat = np.frombuffer(PACKING.decompress(packed[8:], n * width), np.uint8).reshape(width, n)
    return np.ascontiguousarray(flat.T).view(f"<u{width}").ravel().astype(np.int64)


def _sorted_planes(pairs: np.ndarray) -> bytes:
    return _planes(np.diff(pairs, prepend=0), 8)


def _count_words(batches):
    def rows(parts):
        codes, which = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)

    held, size = [], 0
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for i, j in blocks(offsets):
            codes, _ = tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            held.append(np.unique(codes, return_counts=True))
            size += len(held[-1][0])
            if size > 2_000_000:
                codes, n = rows(held)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["word", "n"])
                held, size = [], 0
    if held:
        codes, n = rows(held)
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["word", "n"])


def _level(n: Column) -> Column:
    """Counts up to 1000 as they are, larger ones in steps of about one per cent."""
    return F.when(n <= 1000, n).otherwise(F.lit(1000) + F.ceil(F.log(n / 1000) * 100)).cast("long")


def fit_words(training: DataFrame, head: int = HEAD) -> tuple[KatzModel, DataFrame]:
    """Counts all words of `training` (text); returns the model so far and the table (word, n) of rare words."""
    words = staged(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    levels = words.groupBy(_level(F.col("n")).alias("level")).agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens"))
    levels = {r.level: (r.types, r.tokens) for r in levels.collect()}  # a few thousand levels at most
    room, lowest = head, max(levels, default=0) + 1
    for level in sorted(levels, reverse=True):
        room -= levels[level][0]
        if room < 0:
            break
        lowest = level
    known = words.where(_level(F.col("n")) >= lowest).toArrow().combine_chunks()  # at most `head` rows
    codes = known.column("word").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    discount = good_turing({r: levels[r][0] for r in range(1, GOOD_TURING_UP_TO + 2) if r in levels})
    total = sum(t for _, t in levels.values())
    model = KatzModel(codes[order], known.column("n").to_numpy()[order], total, sum(t for t, _ in levels.values()), discount)
    model.tables = max(MIN_TABLES, -(-total // TOKENS_PER_TABLE))
    given = sum(discount[r] * levels[r][1] for r in range(1, len(discount)) if r in levels) + sum(t for r, (_, t) in levels.items() if r >= len(discount))
    # Discounts free what was seen once or little; without any, unseen words get half an observation.
    model.unseen_mass = max(1 - given / total, 0.5 / (total + 1)) if total else 1.0
    scale = (1 - model.unseen_mass) * total / given if given else 1.0
    model.discount = discount * scale
    number = F.shiftrightunsigned("word", 2).bitwiseOR(F.lit(RARE))
    return model, words.where(_level(F.col("n")) < lowest).select(number.alias("word"), "n")


def _discounted(n: Column, discount: np.ndarray) -> Column:
    return n * F.element_at(F.array(*[F.lit(float(d)) for d in discount]), (F.least(n, F.lit(len(discount) - 1)) + 1).cast("int"))


def _with_word(pairs: DataFrame, key: str, frequent: DataFrame, rare: DataFrame) -> DataFrame:
    """Joins what is known about a word to its pairs. Frequent words have many, so their rows go to every task."""
    return pairs.where(F.col(key) < RARE).join(F.broadcast(frequent), key).unionByName(pairs.where(F.col(key) >= RARE).join(rare, key))


def fit_pairs(training: DataFrame, model: KatzModel, words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts all pairs of `training` and completes `model`; `words` are the rare ones.

    Returns the tables of pairs of frequent words, one row each (number, sorted
    pairs and their counts), and two tables (first, second, n, value). One has
    the pairs with a rare word; `value` is by how much log10 of the probability
    exceeds what backing off would give. The other has the rare words as
    `second`; `value` is log10 of their backoff weight.
    """
    shared = training.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        m = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for i, j in blocks(offsets):
                first, second = m.steps(*tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
                frequent = (first < RARE) & (second < RARE)
                pairs, n = np.unique(first[frequent] * (m.start + 1) + second[frequent], return_counts=True)
                table = _table_of(pairs, m.tables)
                rows = [(t, _sorted_planes(pairs[table == t]), _planes(n[table == t], 4)) for t in range(m.tables) if (table == t).any()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "pairs", "counts"])

    def with_rare(batches):
        m = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for i, j in blocks(offsets):
                first, second = m.steps(*tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))
                rare = (first >= RARE) | (second >= RARE)
                yield pa.RecordBatch.from_arrays([pa.array(first[rare]), pa.array(second[rare])], ["first", "second"])

    def merge(batches):
        part, held = None, []
        for batch in batches:
            for t, pairs, n in zip(batch.column("part").to_pylist(), batch.column("pairs"), batch.column("counts")):
                if t != part and held:
                    yield total(part, held)
                    held = []
                part = t
                held.append((np.cumsum(_numbers(pairs.as_py(), 8)), _numbers(n.as_py(), 4)))
                if len(held) > 32:
                    held = [add(held)]
        if held:
            yield total(part, held)

    def add(held):
        pairs = np.concatenate([p for p, _ in held])
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        return pairs[first], np.add.reduceat(np.concatenate([n for _, n in held])[order], first)

    def total(part, held):
        pairs, n = add(held)
        seen = np.bincount(np.minimum(n, GOOD_TURING_UP_TO + 2), minlength=GOOD_TURING_UP_TO + 3).tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([_sorted_planes(pairs)]), pa.array([_planes(n, 8)]), pa.array([seen], pa.list_(pa.int64()))],
            ["part", "pairs", "counts", "seen"],
        )

    kind = "part long, pairs binary, counts binary"
    tables = staged(
        training.mapInArrow(count, kind).repartition(model.tables, "part").sortWithinPartitions("part").mapInArrow(merge, kind + ", seen array<long>"),
        "pair_tables",
    )
    pairs = staged(
        training.mapInArrow(with_rare, "first long, second long").groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")), "rare_pairs"
    )
    seen = tables.select(F.posexplode("seen").alias("r", "types")).unionByName(pairs.select(F.col("n").alias("r"), F.lit(1).alias("types")))
    seen = seen.where(F.col("r") <= GOOD_TURING_UP_TO + 1).groupBy("r").agg(F.sum("types").alias("types")).collect()
    model.pair_discount = good_turing({r.r: r.types for r in seen})
    discount, lower, size = model.pair_discount, model.lower(), model.start + 1

    def by_history(batches):
        n, mass, below = (np.zeros(size) for _ in range(3))
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
                pair, count = np.cumsum(_numbers(pairs.as_py(), 8)), _numbers(counts.as_py(), 8)
                first, second = pair // size, pair % size
                n += np.bincount(first, count, size)
                mass += np.bincount(first, count * discount[np.minimum(count, len(discount) - 1)], size)
                below += np.bincount(first, lower[second], size)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(x[at]) for x in (n, mass, below))], ["first", "n", "mass", "below"])

    frequent = training.sparkSession.createDataFrame(pa.table({"second": np.arange(model.start), "below": lower}))
    rare = words.select(F.col("word").alias("second"), (_discounted(F.col("n"), model.discount) / max(model.total, 1)).alias("below"))
    pairs = _with_word(pairs, "second", frequent, rare).withColumn("mass", _discounted(F.col("n"), discount))
    sums = (
        tables.select("pairs", "counts").mapInArrow(by_history, "first long, n double, mass double, below double")
        .unionByName(pairs.select("first", F.col("n").cast("double"), "mass", "below"))
        .groupBy("first").agg(*[F.sum(c).alias(c) for c in ("n", "mass", "below")])
    )
    # Where no count was discounted, unseen words get half an observation. They are never
    # among the words seen after another, so there is always something left to back off to.
    history = F.when(F.col("n") - F.col("mass") < 1e-9, F.col("mass") + 0.5).otherwise(F.col("n"))
    room = F.greatest(1 - F.col("below"), F.lit(float(model.unseen_mass)))
    histories = staged(sums.select("first", history.alias("history"), ((1 - F.col("mass") / history) / room).alias("backoff")), "histories")
    frequent, rare = histories.where(F.col("first") < RARE), histories.where(F.col("first") >= RARE)
    h, n, backoff = (c.to_numpy() for c in frequent.toArrow().columns)  # at most one row per frequent word
    model.history, model.backoff = np.zeros(size), np.ones(size)
    model.history[h], model.backoff[h] = n, backoff
    gain = F.log10(F.col("mass") / F.col("history") / F.col("backoff") / F.col("below"))
    weights = words.join(rare, F.col("word") == F.col("first"), "left")
    return (
        tables,
        _with_word(pairs, "first", frequent, rare).select("first", "second", "n", gain.alias("value")),
        weights.select(F.lit(0).cast("long").alias("first"), F.col("word").alias("second"), "n", F.coalesce(F.log10("backoff"), F.lit(0.0)).alias("value")),
    )


def katz_scores(docs: DataFrame, training: Column, text: str = "text", doc_id: str = "doc_id", head: int = HEAD) -> DataFrame:
    """Scores every document with a model learned from those for which `training` is true.

    One row per document id: n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability under word
    frequencies with half an observation added to each word) and score (log10
    probability under the backoff model).

    A null text counts as empty and is a single end. Rows with the same id are
    scored together, as one document; those without an id too. Other columns
    are not read. With nothing to learn from, every token counts as unseen. An
    empty table gives an empty table.
    """
    ship_package(docs.sparkSession)
    body = F.col(text).alias("text")
    learned = docs.where(training).select(body)
    # Texts are worked on in small blocks, so tasks need few of them at a time.
    with batches_of(docs.sparkSession, "4m"):
        model, words = fit_words(learned, head)
        tables = fit_pairs(learned, model, words)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _evaluate(docs.select(F.col(doc_id).alias("doc_id"), body), *tables, shared)


def _request(values: np.ndarray, owner: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """What documents want to look up: sorted distinct values, how often each, and for which documents."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return _sorted_planes(values[first]), _planes(np.diff(np.append(first, len(values))), 4), _planes(owner[order], 4)


def _requests(at: int, tables: int, keys: np.ndarray, owner: np.ndarray) -> list[tuple]:
    table = _table_of(keys, tables)
    return [(at + t, True, *_request(keys[table == t], owner[table == t])) for t in range(tables) if (table == t).any()]


def _evaluate(docs: DataFrame, tables: DataFrame, pairs: DataFrame, words: DataFrame, shared) -> DataFrame:
    """Sends every document's pairs and rare words to the tables that count them, and adds up the answers.

    Documents ask and are answered in blocks: a table returns one row per block,
    with a sum for each document, and a block's rows meet in one task. A pair with a rare word is first taken as if never seen: its word's probability
    times the backoff weight of the word before. The table of such pairs corrects this.
    """
    id_field = docs.schema["doc_id"]
    ids = StructField("doc_ids", ArrayType(id_field.dataType))
    id_list = to_arrow_type(ids.dataType)
    lookup = StructType(
        [StructField("part", LongType()), StructField("asks", BooleanType()), StructField("keys", BinaryType()),
         StructField("counts", BinaryType()), StructField("owners", BinaryType()), StructField("block", LongType()), ids]
    )
    names = lookup.fieldNames()
    sums = ("n", "seen", "base", "score")

    def ask(batches):
        m = shared.value
        lower, block = m.lower(), TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for i, j in blocks(offsets):
                codes, before = tokens(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                owner = np.repeat(np.arange(j - i), np.diff(before))
                first, second = m.steps(codes, before)
                rare = second >= RARE
                mixed = rare | (first >= RARE)
                rows = _requests(0, m.tables, first[~mixed] * (m.start + 1) + second[~mixed], owner[~mixed])
                rows += _requests(m.tables, m.word_tables, second[rare], owner[rare])
                rows += _requests(m.tables + m.word_tables, m.word_tables, _pair_hash(first[mixed], second[mixed]), owner[mixed])
                # What is known about frequent words already is answered on the spot.
                counts, after, before_rare = m.counts[second[~rare]], mixed & ~rare, rare & (first < RARE)
                score = np.bincount(owner[after], np.log10(lower[second[after]]), j - i) + np.bincount(owner[before_rare], np.log10(m.backoff[first[before_rare]]), j - i)
                local = np.stack([np.diff(before), np.bincount(owner[~rare], minlength=j - i), np.bincount(owner[~rare], np.log10(counts + 0.5), j - i), score])
                rows.append((-1 - (block + (block >> 32)) % m.tables, True, local.astype("<f8").tobytes(), b"", b""))
                own = pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), batch.column("doc_id").slice(i, j - i)).cast(id_list)
                lists = pa.concat_arrays([pa.nulls(len(rows) - 1, id_list), own])
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*rows)), pa.array([block] * len(rows)), lists], names)
                block += 1

    def known_rows(batches, at, key):
        tables = shared.value.word_tables
        for batch in batches:
            first, second, counts, values = (batch.column(c).to_numpy() for c in ("first", "second", "n", "value"))
            keys = key(first, second)
            order = np.argsort(keys)
            keys, counts, values = keys[order], counts[order], values[order].astype("<f8")
            table = _table_of(keys, tables)
            rows = [
                (at + t, False, _sorted_planes(keys[table == t]), _planes(counts[table == t], 8), values[table == t].tobytes())
                for t in range(tables) if (table == t).any()
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in zip(*rows)), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), id_list)], names)

    def word_rows(batches):
        return known_rows(batches, shared.value.tables, lambda first, second: second)

    def pair_rows(batches):
        return known_rows(batches, shared.value.tables + shared.value.word_tables, _pair_hash)

    def answer(batches):
        m = shared.value
        lower, size, part, held = m.lower(), m.start + 1, None, []
        for batch in batches:
            for row in range(len(batch)):
                own_part, asks, keys, counts, owners = (batch.column(k)[row].as_py() for k in range(5))
                if own_part != part:
                    part, held, known = own_part, [], None
                if not asks:
                    held.append((np.cumsum(_numbers(keys, 8)), _numbers(counts, 8), *([np.frombuffer(owners, "<f8")] if owners else [])))
                    continue
                n = seen = base = np.zeros(0)
                if part < 0:
                    n, seen, base, score = np.frombuffer(keys, "<f8").reshape(4, -1)
                else:
                    if known is None:
                        if len(held) == 1:  # sorted already
                            known = held[0]
                        else:
                            known = [np.concatenate(x) for x in zip(*held)] if held else [np.zeros(0, np.int64)] * 3
                            order = np.argsort(known[0], kind="stable")
                            known = [x[order] for x in known]
                        held = []
                    key, owner = np.cumsum(_numbers(keys, 8)), _numbers(owners, 4)
                    at = np.minimum(np.searchsorted(known[0], key), max(len(known[0]) - 1, 0))
                    found = known[0][at] == key if len(known[0]) else np.zeros(len(key), bool)
                    count = np.zeros(len(key), np.int64)
                    count[found] = known[1][at[found]]
                    times = _numbers(counts, 4)
                    if part < m.tables:
                        first, second = key // size, key % size
                        factor = m.pair_discount[np.minimum(count, len(m.pair_discount) - 1)]
                        direct = factor * count / np.maximum(m.history[first], 1e-300)
                        value = np.log10(np.where(count > 0, direct, m.backoff[first] * lower[second]))
                    else:
                        value = np.zeros(len(key))
                        value[found] = known[2][at[found]]
                    if m.tables <= part < m.tables + m.word_tables:
                        value += np.log10(m.word_probability(count))
                        seen = np.bincount(owner, np.repeat(count > 0, times))
                        base = np.bincount(owner, np.repeat(np.log10(count + 0.5), times))
                    score = np.bincount(owner, np.repeat(value, times))
                packed = [pa.array([x.astype("<f8").tobytes()]) for x in (n, seen, base, score)]
                yield pa.RecordBatch.from_arrays([batch.column("block").slice(row, 1), *packed, batch.column("doc_ids").slice(row, 1)], ["block", *sums, "doc_ids"])

    def add(batches):
        def rows():
            return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, total)], ["doc_id", *sums])

        block = None
        for batch in batches:
            for row, own_block in enumerate(batch.column("block").to_pylist()):
                if own_block != block:
                    if block is not None:
                        yield rows()
                    # The row with the documents' ids comes first in its block.
                    block, doc_ids = own_block, batch.column("doc_ids").slice(row, 1).flatten()
                    total = np.zeros((len(sums), len(doc_ids)))
                for k, name in enumerate(sums):
                    part = np.frombuffer(batch.column(name)[row].as_py(), "<f8")
                    total[k, : len(part)] += part
        if block is not None:
            yield rows()

    model = shared.value
    empty = F.lit(None)
    frequent_pairs = tables.select(
        "part", F.lit(False).alias("asks"), F.col("pairs").alias("keys"), "counts", *[empty.cast(lookup[c].dataType).alias(c) for c in names[4:]]
    )
    answers = StructType([lookup["block"], *(StructField(c, BinaryType()) for c in sums), ids])
    answered = (
        docs.mapInArrow(ask, lookup).union(words.mapInArrow(word_rows, lookup)).union(pairs.mapInArrow(pair_rows, lookup)).union(frequent_pairs)
        .repartition(3 * model.tables, "part").sortWithinPartitions("part", "asks")
        .mapInArrow(answer, answers)
        .repartition(model.tables, "block").sortWithinPartitions("block", F.col("doc_ids").isNull())
        .mapInArrow(add, StructType([id_field, *(StructField(c, DoubleType()) for c in sums)]))
        .groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in sums])
    )
    # A row here holds the numbers of a whole block of documents, so few of them make a batch.
    with batches_of(docs.sparkSession, "1m"):
        scores = staged(answered, "scores")
    each = float(np.log10(model.total + 0.5 * (model.types + 1)))
    return scores.select(
        "doc_id", F.col("n").cast("long").alias("n_tokens"), F.round("seen").cast("long").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base") - F.col("n") * each).alias("base_score"), "score",
    )
