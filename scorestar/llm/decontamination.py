"""Find documents that hold benchmark items: BM25 with block-max WAND over passages, then overlap."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.session import checkpoint_root

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
K1, B = 1.2, 0.75
BLOCK = 8
SHINGLE = 5
INDEX_BYTES = 32 << 20


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer, its last sentence; one sentence is all question."""
    question, *rest = SENTENCE_END.split(text.strip())
    answer = rest.pop() if rest else ""
    return words_of(" ".join([question, *rest])), words_of(answer)


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def overlap(part: list[str], shingles: set[tuple[str, ...]], words: list[str]) -> float:
    """Share of a part's five-word shingles that a passage has; 1 for an empty part.

    A part of fewer than five words must occur as it is.
    """
    if not part:
        return 1.0
    if len(part) < SHINGLE:
        return float(f" {' '.join(part)} " in f" {' '.join(words)} ")
    own = _shingles(part)
    return len(own & shingles) / len(own)


class ItemIndex:
    """An inverted index of benchmark items with BM25 weights and their maximum per block of items.

    An item's weights are divided by their sum, so a passage with all its
    words scores 1.  `threshold` is the least score to retrieve.  Words that
    are so common that they add little to any item have no postings: `common`
    holds the most that they can add in each block, as WAND skips lists whose
    bounds can't reach the threshold.

    `known` describes all items where these are only a part of them: how many
    there are, their mean length, and how many of them hold each word.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.7, common: float = 0.45,
                 known: tuple[int, float, dict[str, int]] | None = None):
        parts = [(i, *question_and_answer(t)) for i, t in items]
        self.items = [(i, q, a) for i, q, a in parts if q or a]
        self.threshold = threshold
        counts = [Counter(q + a) for _, q, a in self.items]
        total, mean, held = known or (len(counts), sum(sum(c.values()) for c in counts) / max(1, len(counts)),
                                      Counter(w for c in counts for w in c))
        self.weights = []
        for c in counts:
            norm = K1 * (1 - B + B * sum(c.values()) / mean)
            raw = {w: math.log(1 + (total - held[w] + 0.5) / (held[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                   for w, n in c.items()}
            whole = sum(raw.values())
            self.weights.append({w: x / whole for w, x in raw.items()})
        blocks = len(self.items) // BLOCK + 1
        self.common = np.zeros(blocks)
        top: dict[str, dict[int, float]] = defaultdict(dict)
        for n, own in enumerate(self.weights):
            rest = 0.0
            for word in sorted(own, key=lambda w: (-held[w], w)):
                if rest + own[word] <= common:
                    rest += own[word]
                else:
                    top[word][n // BLOCK] = max(own[word], top[word].get(n // BLOCK, 0.0))
            self.common[n // BLOCK] = max(self.common[n // BLOCK], rest)
        self.numbers = {w: i for i, w in enumerate(top)}
        self.starts = np.cumsum([0, *(len(b) for b in top.values())])
        self.blocks = np.array([b for held_by in top.values() for b in held_by], dtype=np.int64)
        self.bounds = np.array([x for held_by in top.values() for x in held_by.values()])
        self.stride = max([64, *(len(q) + len(a) for _, q, a in self.items)])

    def passages(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """(start word, block) of the passages whose bound in a block reaches the threshold.

        Passages are two strides long and start every stride, so each item
        that a document holds lies whole in one of them.
        """
        found = np.fromiter((self.numbers.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        at = np.flatnonzero(found >= 0)
        if not len(at):
            return
        term, stretch = found[at], at // self.stride
        length = self.starts[term + 1] - self.starts[term]
        posting = np.repeat(self.starts[term] - np.cumsum(length) + length, length) + np.arange(length.sum())
        # Repeated words count each time: a bound may be too high, never too low.
        cell, inverse = np.unique(np.repeat(stretch, length) * len(self.common) + self.blocks[posting],
                                  return_inverse=True)
        bound = np.bincount(inverse, weights=self.bounds[posting])
        # A passage is two stretches: add the bound of the same block in the next one.
        after = np.searchsorted(cell, cell + len(self.common))
        after[after == len(cell)] = 0
        follows = cell[after] == cell + len(self.common)
        total = bound + np.where(follows, bound[after], 0)
        stretch, block = np.divmod(cell, len(self.common))
        least = self.threshold - 1e-9 - self.common[block]
        # The passage before may have only common words in its first stretch, and so no bound of its own.
        alone = (stretch > 0) & ~np.isin(cell - len(self.common), cell) & (bound >= least)
        for these, start in ((total >= least, stretch), (alone, stretch - 1)):
            yield from zip((start[these] * self.stride).tolist(), block[these].tolist())

    def search(self, text: str | None, least: float = 0.8) -> dict[int, float]:
        """{item: score} of the items in a text whose question and answer both overlap enough."""
        words, hits = words_of(text), {}
        for start, block in self.passages(words):
            passage = words[start:start + 2 * self.stride]
            has, shingles = set(passage), None
            for n in range(block * BLOCK, min(len(self.items), (block + 1) * BLOCK)):
                item, question, answer = self.items[n]
                score = sum(x for w, x in self.weights[n].items() if w in has)
                if score < self.threshold - 1e-9 or score <= hits.get(item, 0.0):
                    continue
                shingles = shingles or _shingles(passage)
                if overlap(question, shingles, passage) >= least and overlap(answer, shingles, passage) >= least:
                    hits[item] = min(1.0, score)
        return hits


def _indexes(items: DataFrame) -> Iterator[Broadcast[ItemIndex]]:
    """Indexes over parts of about INDEX_BYTES of the items' text, so that each is small enough to send out.

    Words are weighted by all items, so an item's score doesn't depend on the part that it is in.
    """
    send = items.sparkSession.sparkContext.broadcast
    known = items.where("text IS NOT NULL").select("item_id", "text")
    parts = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES + 1
    if parts == 1:
        yield send(ItemIndex(sorted(map(tuple, known.collect()), key=str)))
        return
    split = F.arrow_udf(lambda texts: pa.array([sum(question_and_answer(t), []) for t in texts.to_pylist()],
                                               pa.list_(pa.string())), "array<string>")
    worded = known.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))) \
        .withColumn("words", split("text")).where(F.size("words") > 0).checkpoint()
    total, mean = worded.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    words = worded.select("part", F.explode(F.array_distinct("words")).alias("word")).checkpoint()
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    for part in range(parts):
        rows = worded.where(F.col("part") == part).select("item_id", "text").collect()
        own = held.join(words.where(F.col("part") == part).select("word").distinct(), "word").collect()
        yield send(ItemIndex(sorted(map(tuple, rows), key=str), known=(total, mean, dict(map(tuple, own)))))


def _hits(index: Broadcast[ItemIndex]) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        rows = [[{"item_id": i, "score": s} for i, s in sorted(index.value.search(t).items(), key=str)]
                for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())])))
    return F.arrow_udf(search, "array<struct<item_id:long,score:double>>")("text")


def _searched(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All documents with the items that they hold, by id, in `hits`.

    Documents are written between the parts of a very large set of items, so
    a task holds one index at a time.
    """
    checkpoint_root(docs.sparkSession)
    found = None
    for index in _indexes(items):
        found = docs.select("*", _hits(index).alias("hits")) if found is None \
            else found.checkpoint().withColumn("hits", F.concat("hits", _hits(index)))
    return found.withColumn("hits", F.array_sort("hits"))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold items: their columns with `hits`, an array of (item_id, score).

    Every passage of every text is searched.  A document with null text, or an
    item without words, never matches.  A column `hits` of docs is replaced.
    """
    return _searched(docs.drop("hits"), items).where(F.size("hits") > 0)


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the columns they had."""
    own = docs.withColumnRenamed("hits", "_own_hits")
    return _searched(own, items).where(F.size("hits") == 0).drop("hits").withColumnRenamed("_own_hits", "hits")
