"""Hierarchical Pitman-Yor language model with Gibbs-sampled seating.

Every word occurrence is a customer of the restaurant of its context, the word before it.  Guests
at one table eat the same word, and a new table sends a customer to the parent restaurant, which all
contexts share.  Every word of the corpus has a restaurant, so contexts grow with the corpus.

Restaurants live in buckets that tasks work on side by side; only the number of tables per word
reaches the parent.  A word that stands before very many others has its restaurant split by the
words that follow: the chance of a slice is learned too, and each slice is seated by itself.

All words are counted exactly.  Words beyond the most frequent ones share one dish, and a restaurant
of their own says which of them it is; equally frequent ones have equal chances there, so they are
seated by count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.llm.storage import stored

#: Most frequent words, which are dishes of their own and whose counts are sent to every task.
KNOWN = 100_000
#: Bits of a pair's number that hold the dish; the others hold the context.
DISH_BITS = 17
#: Word pairs of the corpus dealt to one bucket, and sorted at once before they are dealt.
BUCKET_TOKENS, DEALT_AT_ONCE = 2_000_000, 1_000_000
#: Gibbs sweeps left out and used, and how often all guests are seated anew in a sweep.
BURN_IN, SAMPLES, MOVES = 2, 2, 6
#: Guests of a dish up to which the chance of every number of tables is computed.
EXACT = 64
#: Words with equal counts that are seated on behalf of all such words.
REPLICAS = 50
#: Ends every text; no word holds a line break.
END = b"\n"
#: Distinct words counted before a task passes them on.
COUNTED_AT_ONCE = 500_000


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                          ["word", "count"])

    seen: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(tokens(text.as_py()))
            if len(seen) >= COUNTED_AT_ONCE:
                yield counted(seen)
                seen = Counter()
    yield counted(seen)


class Vocabulary:
    """Numbers of contexts and dishes, and the buckets that their pairs are dealt to."""

    def __init__(self, known: dict[bytes, int], counts: np.ndarray, total: int) -> None:
        self.known, self.counts = known, counts
        self.buckets = max(1, -(-total // BUCKET_TOKENS))
        # The last entry stands for contexts that are not among the known words.
        self.slices = np.r_[-(-counts // BUCKET_TOKENS), 1].astype(np.uint64)

    def pairs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Dish of each word (the number of known words for all others), and its pair with the word before."""
        rare = len(self.known)
        dish = np.array([self.known.get(w, rare) for w in words], dtype=np.uint64)
        context = np.r_[np.uint64(self.known.get(END, rare)), dish[:-1]]
        for i in np.flatnonzero(dish[:-1] == rare):
            context[i + 1] = (1 << DISH_BITS) + (xxhash.xxh64_intdigest(words[i]) >> (DISH_BITS + 1))
        return dish, context << np.uint64(DISH_BITS) | dish

    def restaurants(self, pairs: np.ndarray) -> np.ndarray:
        """A number for the restaurant of each pair: its context and, where that is split, the slice of the dish."""
        context, dish = pairs >> np.uint64(DISH_BITS), pairs & np.uint64((1 << DISH_BITS) - 1)
        slices = self.slices[np.minimum(context, len(self.known)).astype(np.int64)]
        return (context + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + self.slice_of(dish, slices) * np.uint64(0xD6E8FEB86659FD93)

    @staticmethod
    def slice_of(dish: np.ndarray, slices: np.ndarray) -> np.ndarray:
        return (dish * np.uint64(0x9E3779B1) >> np.uint64(7)) % slices

    def bucket_of(self, pairs: np.ndarray) -> np.ndarray:
        return ((self.restaurants(pairs) >> np.uint64(20)) % np.uint64(self.buckets)).astype(np.int32)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte, which suits sorted and small ones."""
    return pa.Codec("zstd", 3).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), asbytes=True)


def unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.Codec("zstd").decompress(data, count * size), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(size, count).T).view(kind).ravel()


def packed_sorted(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=values.dtype.type(0)))


def unpacked_sorted(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(unpacked(data, count, np.uint64), dtype=np.uint64)


def block(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([columns], schema=BLOCK)


#: Pairs of one bucket.  Training counts are in ``counts``; ``owners`` and ``texts`` say which texts hold the pairs to score.
BLOCK = pa.schema([("bucket", pa.int32()), ("size", pa.int64()), ("pairs", pa.binary()), ("counts", pa.binary()),
                   ("owners", pa.binary()), ("texts", pa.binary())])
BLOCK_COLUMNS = "bucket int, size long, pairs binary, counts binary, owners binary, texts binary"


def deal_pairs(vocabulary: Vocabulary, keep_texts: bool) -> Callable:
    """A task that sorts the word pairs of its texts into blocks, one per bucket: counted, or with their texts."""

    def deal(found: list[np.ndarray], texts: list[int]) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate(found)
        if keep_texts:
            owner = np.repeat(np.arange(len(found), dtype=np.uint32), [len(f) for f in found])
            order = np.argsort(pairs, kind="stable")
            pairs, extra = pairs[order], owner[order]
        else:
            pairs, extra = np.unique(pairs, return_counts=True)
        bucket = vocabulary.bucket_of(pairs)
        order = np.argsort(bucket, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            common = {"bucket": int(bucket[rows[0]]), "size": len(rows), "pairs": packed_sorted(pairs[rows])}
            if keep_texts:
                used, own = np.unique(extra[rows], return_inverse=True)
                yield block(**common, owners=packed(own.astype(np.uint32)), texts=np.array(texts, dtype=np.int64)[used].tobytes())
            else:
                yield block(**common, counts=packed(extra[rows].astype(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                pairs = vocabulary.pairs(tokens(text.as_py()))[1]
                for start in range(0, len(pairs), DEALT_AT_ONCE):
                    found.append(pairs[start:start + DEALT_AT_ONCE])
                    texts.append(key)
                    size += len(found[-1])
                    if size >= DEALT_AT_ONCE:
                        yield from deal(found, texts)
                        found, texts, size = [], [], 0
        if found:
            yield from deal(found, texts)

    return run


def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task that makes one block of all counted blocks of a bucket."""
    found: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found.setdefault(row["bucket"], []).append(row)
    for bucket, rows in found.items():
        pairs, at = np.unique(np.concatenate([unpacked_sorted(r["pairs"], r["size"]) for r in rows]), return_inverse=True)
        counts = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(counts, at, np.concatenate([unpacked(r["counts"], r["size"], np.int64) for r in rows]))
        yield block(bucket=bucket, size=len(pairs), pairs=packed_sorted(pairs), counts=packed(counts))


@lru_cache(maxsize=4)
def seatings(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat n guests of a dish at t tables, at [n, t]."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0
    for n in range(1, EXACT):
        joins = np.log(np.maximum(n - discount * np.arange(1, EXACT + 1), discount / 2))
        ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], ways[n, 1:] + joins)
    return ways


def draw_tables(count: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Number of tables of each dish when all its guests are seated at once; ``weight`` is that of one table.

    Up to ``EXACT`` guests the chances of all numbers are summed exactly.  Beyond, the tables are a
    Poisson number of groups whose sizes add up to the guests: one large group, and others with
    the mean and variance of the saddle point.  The work doesn't grow with the guests.
    """
    tables = np.ones(len(count), dtype=np.int64)
    for low, high in ((2, 4), (5, 16), (17, EXACT)):
        at = np.flatnonzero((count >= low) & (count <= high))
        chance = seatings(discount)[count[at], 1:high + 1] + np.log(weight[at])[:, None] * np.arange(1, high + 1)
        through = np.exp(chance - chance.max(axis=1, keepdims=True)).cumsum(axis=1)
        tables[at] += (through < random.random((len(at), 1)) * through[:, -1:]).sum(axis=1)
    at = np.flatnonzero(count > EXACT)
    n, y = count[at].astype(np.float64), weight[at]
    # Newton's method for x, where y * (1 - exp(x)) * exp((discount - 1) * x) = n.
    x = np.minimum(np.log(y / n) / (1 - discount), -0.5 * n / np.maximum(y, n))
    for _ in range(15):
        x += (np.log(y / n) + np.log(-np.expm1(x)) - (1 - discount) * x) / (np.exp(x) / -np.expm1(x) + 1 - discount)
    mean = -y * np.expm1(discount * x) / discount
    spread = n + y * np.expm1(x) ** 2 * (1 - discount) * np.exp((discount - 2) * x)
    tries = np.ceil(mean / np.clip(n * n / spread / mean, 1e-6, 1)).astype(np.int64)
    tables[at] = np.minimum(1 + random.binomial(tries, np.minimum(mean / np.maximum(tries, 1), 1)), count[at])
    return tables


class Restaurant:
    """Guests and tables of each dish in one restaurant.

    ``times`` says how many equal dishes a dish stands for.
    """

    def __init__(self, count: np.ndarray, tables: np.ndarray | None, discount: float,
                 times: np.ndarray | None = None, strength: float = 1.0) -> None:
        self.count, self.discount, self.strength = count, discount, strength
        self.times = np.ones(len(count)) if times is None else times
        self.tables = None if tables is None else np.minimum(tables, count)

    def total_tables(self) -> float:
        return float((self.tables * self.times).sum())

    def seat(self, base: np.ndarray, pull: float, random: np.random.Generator) -> None:
        self.tables = draw_tables(self.count, self.discount * pull * base, self.discount, random)

    def reseat(self, base: np.ndarray, random: np.random.Generator) -> None:
        """One Gibbs move of all guests together.

        The dishes depend on each other only by the total of tables.  Given a gamma variable of that
        shape, the pull towards new tables, they are independent.
        """
        own = self.strength / self.discount
        if self.tables is None:
            # Start where the pull equals the tables that it leads to.
            low, high = own, own + float((self.count * self.times).sum())
            while high > 1.01 * low:
                pull = (low * high) ** 0.5
                self.seat(base, pull, random)
                low, high = (pull, high) if own + self.total_tables() > pull else (low, pull)
        self.seat(base, random.gamma(own + self.total_tables()), random)

    def chances(self) -> tuple[np.ndarray, float]:
        """Chance of each dish from its own tables, and the share left to the parent."""
        everyone = self.strength + float((self.count * self.times).sum())
        own = (self.count - self.discount * self.tables) / everyone
        return own, (self.strength + self.discount * self.total_tables()) / everyone


class Seating:
    """The restaurants of one bucket, seated given the chances of the parent."""

    def __init__(self, vocabulary: Vocabulary, pairs: np.ndarray, counts: np.ndarray, parent: np.ndarray, discount: float, seed: int) -> None:
        self.vocabulary, self.pairs, self.parent = vocabulary, pairs, parent
        self.names, first, self.group = np.unique(vocabulary.restaurants(pairs), return_index=True, return_inverse=True)
        self.dish = (pairs & np.uint64((1 << DISH_BITS) - 1)).astype(np.int64)
        # Chance that the parent gives to a slice, and everyone who follows the context in any slice.
        self.mass, everyone = np.ones(len(self.names)), np.zeros(len(self.names))
        guests = np.bincount(self.group, counts, len(self.names))
        for g in np.flatnonzero(vocabulary.slices[np.minimum(pairs[first] >> np.uint64(DISH_BITS), len(vocabulary.known)).astype(np.int64)] > 1):
            context = int(pairs[first[g]] >> np.uint64(DISH_BITS))
            self.mass[g], everyone[g] = slice_mass(vocabulary, parent, context, self.dish[first[g]]), vocabulary.counts[context]
        self.slice_chance = np.where(everyone > 0, (guests + self.mass) / (everyone + 1), 1.0)
        random, own = np.random.default_rng(seed), 1 / discount
        several = np.flatnonzero(counts > 1)
        group, count = self.group[several], counts[several]
        base = discount * parent[self.dish[several]] / self.mass[group]
        self.tables = np.ones(len(pairs), dtype=np.int64)
        alone = own + np.bincount(self.group, counts == 1, len(self.names))
        pull = alone + np.bincount(group, count ** discount, len(self.names))
        for _ in range(MOVES):
            # The dishes depend on each other only by the total of tables.  Given a gamma variable of
            # that shape, the pull towards new tables, they are independent.
            drawn = draw_tables(count, pull[group] * base, discount, random)
            pull = random.gamma(alone + np.bincount(group, drawn, len(self.names)))
            self.tables[several] = drawn
        total = np.bincount(self.group, self.tables, len(self.names))
        self.back = (1 + discount * total) / (1 + guests)
        self.own = (counts - discount * self.tables) / (1 + guests)[self.group]

    def chances(self, pairs: np.ndarray) -> np.ndarray:
        """Chance of each pair's dish after its context."""
        dish = (pairs & np.uint64((1 << DISH_BITS) - 1)).astype(np.int64)
        chance = self.parent[dish]
        names = self.vocabulary.restaurants(pairs)
        if not len(self.pairs):
            return chance
        place = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        own = np.where(self.pairs[at] == pairs, self.own[at], 0.0)
        inside = self.slice_chance[place] * (own + self.back[place] * chance / self.mass[place])
        # A slice without any guest still has what the parent gives to it.
        context = np.minimum(pairs >> np.uint64(DISH_BITS), len(self.vocabulary.known)).astype(np.int64)
        split = self.vocabulary.slices[context] > 1
        guests = np.r_[self.vocabulary.counts, 0][context]
        return np.where(self.names[place] == names, inside, np.where(split, chance / (guests + 1), chance))


def slice_mass(vocabulary: Vocabulary, parent: np.ndarray, context: int, dish: int) -> float:
    """Chance that the parent gives to all dishes in the slice of ``dish``."""
    slices = vocabulary.slices[context]
    every = vocabulary.slice_of(np.arange(len(parent), dtype=np.uint64), slices)
    return float(parent[every == every[dish]].sum())


def sent_tables(vocabulary: Vocabulary, parent: np.ndarray, discount: float, seed: int) -> Callable:
    """A task that seats its restaurants and tells how many tables each dish has there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(len(parent), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                place = Seating(vocabulary, unpacked_sorted(row["pairs"], row["size"]), unpacked(row["counts"], row["size"], np.int64),
                                parent, discount, seed + row["bucket"])
                np.add.at(sent, place.dish, place.tables)
        at = np.flatnonzero(sent)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sent[at])], ["dish", "tables"])

    return run


class LanguageModel:
    """Exact word counts, the stored restaurants, and the parent's chances in each sample."""

    def __init__(self, words: DataFrame, vocabulary: Vocabulary, total: int, distinct: int) -> None:
        self.words, self.vocabulary, self.total, self.distinct = words, vocabulary, total, distinct
        self.pairs: DataFrame | None = None
        self.discount = 0.5
        self.parents: list[np.ndarray] = []
        #: Chances of words that share a dish, by their count, and of a word never seen.
        self.rare_counts, self.rare_chances, self.unseen = np.zeros(0, np.int64), np.zeros(0), 1.0


def seat_rare_words(model: LanguageModel, discount: float, random: np.random.Generator) -> None:
    """Chances of the words beyond the known ones, given that it is one of them."""
    by_count = model.words.groupBy("count").agg(F.count("*").alias("words")).orderBy("count").toPandas()
    rare, spread = by_count["count"].to_numpy(), by_count["words"].to_numpy().copy()
    np.subtract.at(spread, np.searchsorted(rare, model.vocabulary.counts), 1)
    rare, spread = rare[spread > 0], spread[spread > 0]
    if not len(rare):
        return
    copies = np.minimum(spread, REPLICAS)
    place = Restaurant(np.repeat(rare, copies), None, discount, np.repeat(spread / copies, copies))
    even = 1 / (spread.sum() + 1)
    place.reseat(np.full(copies.sum(), even), random)
    own, left = place.chances()
    model.rare_counts, model.unseen = rare, left * even
    model.rare_chances = np.bincount(np.repeat(np.arange(len(rare)), copies), own + left * even) / copies


def train(texts: DataFrame, text_column: str = "text", seed: int = 23) -> LanguageModel:
    """Learn from every text.  Without texts all words are equally unlikely."""
    texts = texts.select(F.lit(0).cast("long").alias("key"), texts[text_column].alias("text"))
    words = stored(texts.select("text").mapInArrow(count_words, "word binary, count long").groupBy("word")
                   .agg(F.sum("count").alias("count")), "lm-words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("count"), "word").limit(KNOWN).collect()
    vocabulary = Vocabulary({bytes(r.word): i for i, r in enumerate(top)}, np.array([r["count"] for r in top], dtype=np.int64), total)
    model = LanguageModel(words, vocabulary, total, distinct)
    if not total:
        return model
    once, twice = (words.where(F.col("count") == n).count() for n in (1, 2))
    model.discount = discount = float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))
    random = np.random.default_rng(seed)
    seat_rare_words(model, discount, random)
    model.pairs = stored(texts.mapInArrow(deal_pairs(vocabulary, False), BLOCK_COLUMNS)
                         .repartitionById(vocabulary.buckets, F.col("bucket")).mapInArrow(merge_counts, BLOCK_COLUMNS), "lm-pairs")
    # The last dish stands for all words beyond the known ones and a word never seen.
    even = np.r_[np.ones(len(top)), distinct - len(top) + 1] / (distinct + 1)
    parent = np.r_[vocabulary.counts, total - vocabulary.counts.sum() + 1] / (total + 1)
    tables = None
    for k in range(BURN_IN + SAMPLES):
        sent = np.zeros(len(parent), dtype=np.int64)
        for r in model.pairs.select("bucket", "size", "pairs", "counts").mapInArrow(
                sent_tables(vocabulary, parent, discount, seed + 1000 * k), "dish long, tables long") \
                .groupBy("dish").agg(F.sum("tables").alias("tables")).collect():
            sent[r.dish] = r.tables
        root = Restaurant(sent, tables, discount)
        for _ in range(MOVES):
            root.reseat(even, random)
        own, left = root.chances()
        parent, tables = own + left * even, root.tables
        if k >= BURN_IN:
            model.parents.append(parent)
    return model


def count_known(model: LanguageModel) -> Callable:
    """A task that adds up what its words tell; words that were not sent along become rows of their own."""
    known = model.vocabulary.known
    base = np.log10(np.r_[model.vocabulary.counts, 0] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            out: list[tuple] = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                words = tokens(text.as_py())
                ids = np.array([known.get(w, -1) for w in words])
                found = ids >= 0
                # A name with a blank is no word, so this row meets no count.
                out.append((number, key, b" %d" % number, len(words), int(found.sum()), float(base[ids[found]].sum())))
                out += [(number, None, words[i], 0, 0, 0.0) for i in np.flatnonzero(~found)]
                number += 1
            at = np.array([r[0] for r in out], dtype=np.int64) - (out[0][0] if out else 0)
            columns = [pa.array(c, k) for c, k in zip(list(zip(*out))[1:] if out else [[]] * 5, (
                pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(at)), batch["id"].take(pa.array(at)), *columns],
                                             ["row", "id", "key", "word", "n_tokens", "n_known", "base"])

    return run


def score_pairs(model: LanguageModel, seed: int) -> Callable:
    """A task that adds up, per text, the log10 chances of the pairs in its buckets, and counts the ends of texts."""
    vocabulary, parents, discount = model.vocabulary, model.parents, model.discount
    end = vocabulary.known.get(END, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, asked = [], []
        for batch in batches:
            for row in batch.to_pylist():
                (asked if row["counts"] is None else learned).append(row)
        pairs = np.concatenate([np.zeros(0, np.uint64), *(unpacked_sorted(r["pairs"], r["size"]) for r in learned)])
        counts = np.concatenate([np.zeros(0, np.int64), *(unpacked(r["counts"], r["size"], np.int64) for r in learned)])
        order = np.argsort(pairs)
        places = [Seating(vocabulary, pairs[order], counts[order], parent, discount, seed + k) for k, parent in enumerate(parents)]
        for row in asked:
            wanted, at = np.unique(unpacked_sorted(row["pairs"], row["size"]), return_inverse=True)
            chance = np.log10(sum(place.chances(wanted) for place in places) / len(places))
            owner, texts = unpacked(row["owners"], row["size"], np.uint32), np.frombuffer(row["texts"], dtype=np.int64)
            ends = (wanted & np.uint64((1 << DISH_BITS) - 1)) == end
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts), pa.array(np.bincount(owner, chance[at], len(texts))),
                 pa.array(np.bincount(owner, ends[at], len(texts)).astype(np.int64))], ["key", "score", "copies"])

    return run


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
                seed: int = 29) -> DataFrame:
    """Log10 probability of every whole text, its end included, under the model and under word counts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (counts with one added to each), ``score`` and ``perplexity`` (per token).
    Null texts are empty; repeated rows get a row each.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    schema = rows.select("row", "id", "key", F.lit(b"").alias("word"), *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                         F.lit(0.0).alias("base")).schema
    for field in schema:
        field.nullable = True
    told = rows.mapInArrow(count_known(model), schema)
    chances = docs.sparkSession.createDataFrame(
        [(int(c), float(np.log10(p))) for c, p in zip(model.rare_counts, model.rare_chances)], "count long, chance double")
    rare = model.words.join(F.broadcast(chances), "count")
    own: Column = F.col("n_tokens") > 0
    joined = told.join(rare, "word", "left").select(
        "row", "id", "key", "n_tokens", (F.col("n_known") + F.when(F.col("count").isNull(), 0).otherwise(1)).alias("n_known"),
        (F.col("base") + F.when(own, 0.0).otherwise(F.log10(F.coalesce("count", F.lit(0)) + 1))).alias("base"),
        F.when(own, 0.0).otherwise(F.coalesce("chance", F.lit(float(np.log10(model.unseen))))).alias("rare_score"))
    counted = joined.groupBy("row", "id").agg(
        F.max("key").alias("key"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "rare_score")])
    if model.pairs is None:
        scored = counted.withColumn("score", F.col("rare_score"))
    else:
        # Texts are told apart by a hash; equal ones add up to as many times the score as they have ends.
        asked = rows.select("key", "text").mapInArrow(deal_pairs(model.vocabulary, True), BLOCK_COLUMNS)
        by_text = asked.unionByName(model.pairs).repartitionById(model.vocabulary.buckets, F.col("bucket")) \
            .mapInArrow(score_pairs(model, seed), "key long, score double, copies long") \
            .groupBy("key").agg((F.sum("score") / F.sum("copies")).alias("pair_score"))
        scored = counted.join(by_text, "key", "left").withColumn("score", F.col("rare_score") + F.col("pair_score"))
    size = float(np.log10(model.total + model.distinct + 1))
    return scored.select(
        F.col("id").alias("doc_id"), "n_tokens", "n_known", F.lit(int(model.total)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * size).alias("base_score"), "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
