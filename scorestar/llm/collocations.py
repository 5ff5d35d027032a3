"""Find the phrases of each language whose words occur together far more often than apart.

Counting works with stripes: each prefix keys a counter of the words that
follow it.  The empty prefix counts words, a prefix of two words counts third
words.  Stripes of the same prefix are merged by adding them up element by
element, and one merged stripe then tells how often its prefix occurs (the sum
over all elements), which longer phrases continue it, and how common the most
common of these is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorestar.operators.joins import bounded_broadcast
from scorestar.session import checkpoint_root

SEPARATORS = b".,;:!?\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
CLEAN = bytes.maketrans(UPPER + b"\t" + SEPARATORS, UPPER.lower() + b" " + b"\n" * len(SEPARATORS))
#: Follows the last word of a piece; no word holds a separator.
END = "."
#: Bytes of text whose stripes are made at once, and words looked at together.
AT_ONCE = 8 << 20
WINDOW = 1 << 20
#: Bytes of text for each bucket of stripes: what one group merges in memory.
BUCKET_BYTES = 4 << 20
STRIPES = "lang string, bucket long, elements string, counts array<int>"
FOUND = "lang string, phrase string, words int, a long, longer long"


def split_words(texts: list[bytes]) -> pa.Array:
    """The words of some texts, lower-cased (A-Z), with END after each piece."""
    pieces = b"\n".join(t.translate(CLEAN) for t in texts).replace(b"\n", b" . ") + b" . . ."
    words = pc.split_pattern(pa.array([pieces], pa.binary()).cast(pa.string()), " ").flatten()
    return words.filter(pc.not_equal(words, ""))


def stripe_elements(texts: list[bytes]) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Stripes of some texts, element by element: hash of the prefix, "prefix next" and count."""
    coded = split_words(texts).dictionary_encode()
    ids, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    v, end = len(words), words.index(END).as_py()
    hashes = np.array([zlib.crc32(w.encode()) for w in words.to_pylist()], dtype=np.uint64)
    single = np.bincount(ids, minlength=v)
    single[end] = 0
    seen = np.flatnonzero(single)
    yield hashes[seen], pc.binary_join_element_wise("", words.take(pa.array(seen)), " "), single[seen]
    for at in range(0, len(ids) - 2, WINDOW):
        third = ids[at + 2:at + 2 + WINDOW]
        first, second = ids[at:at + len(third)], ids[at + 1:at + 1 + len(third)]
        inside = (first != end) & (second != end)
        prefixes, prefix = np.unique(first[inside] * v + second[inside], return_inverse=True)
        elements, n = np.unique(prefix * v + third[inside], return_counts=True)
        first, second = np.divmod(prefixes[elements // v], v)
        yield (hashes[first] * np.uint64(0x9E3779B1) + hashes[second],
               pc.binary_join_element_wise(*(words.take(pa.array(i)) for i in (first, second, elements % v)), " "), n)


def _stripes(buckets: int):
    """Turns batches of (lang, text) into blocks of stripes, one for each bucket of prefixes."""
    def blocks(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        for hashes, elements, n in stripe_elements(texts):
            bucket = ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            if not len(order):
                continue
            bucket, n = bucket[order].astype(np.int64), n[order].astype(np.int32)
            starts = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0]))
            ends = pa.array(np.append(starts, len(order)).astype(np.int32))
            joined = pc.binary_join(pa.ListArray.from_arrays(ends, elements.take(pa.array(order))), "\n")
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(starts)), pa.array(bucket[starts]), joined, pa.ListArray.from_arrays(ends, pa.array(n))],
                ["lang", "bucket", "elements", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                waiting.setdefault(lang, []).append(text)
                held[lang] = held.get(lang, 0) + len(text)
                if sum(held.values()) >= AT_ONCE:
                    fullest = max(held, key=held.get)
                    held.pop(fullest)
                    yield from blocks(fullest, waiting.pop(fullest))
        for lang, texts in waiting.items():
            yield from blocks(lang, texts)

    return run


def _add_up(parts: list[pa.Table]) -> pa.Table:
    """Merge stripes: equal elements become one, with their counts added up."""
    merged = pa.concat_tables(parts).group_by("element", use_threads=False).aggregate([("n", "sum")])
    return merged.select(["element", "n_sum"]).rename_columns(["element", "n"])


def _merged(least: int):
    """Turns the stripes of one bucket into the counts of its phrases that occur `least` times or more."""
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, parts, size = key[0].as_py(), [], 0
        for batch in batches:
            for row in range(len(batch)):
                elements = pc.split_pattern(batch.column("elements").slice(row, 1), "\n").flatten()
                parts.append(pa.table({"element": elements,
                                       "n": batch.column("counts").slice(row, 1).flatten().cast(pa.int64())}))
                size += len(elements)
                if size > 2 * WINDOW and size > 2 * len(parts[0]):
                    parts = [_add_up(parts)]
                    size = len(parts[0])
        stripes = _add_up(parts)
        halves = pc.split_pattern(stripes["element"], " ", max_splits=1, reverse=True).combine_chunks()
        stripes = stripes.append_column("prefix", pc.list_element(halves, 0)).append_column("next", pc.list_element(halves, 1))
        often = pc.and_(pc.greater_equal(stripes["n"], least), pc.not_equal(stripes["next"], END))
        stripes = stripes.append_column("longer", pc.if_else(often, stripes["n"], 0))
        totals = stripes.group_by("prefix", use_threads=False).aggregate([("n", "sum"), ("longer", "max")])
        totals = totals.filter(pc.or_(pc.greater_equal(totals["n_sum"], least), pc.equal(totals["prefix"], "")))
        longer = stripes.filter(often)
        words = pc.if_else(pc.equal(longer["prefix"], ""), 1, 3)
        for phrase, size, a, most in (
                (totals["prefix"], pc.if_else(pc.equal(totals["prefix"], ""), 0, 2), totals["n_sum"], totals["longer_max"]),
                (pc.utf8_ltrim(longer["element"], " "), words, longer["n"], pa.array(np.zeros(len(longer), np.int64)))):
            yield from pa.table({
                "lang": pa.repeat(lang, len(phrase)), "phrase": phrase.cast(pa.string()), "words": size.cast(pa.int32()),
                "a": a, "longer": most}).to_batches()

    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words that occur `least` times or more in a language: lang, phrase, words, a, longer.

    `longer` is, for two words, the count of their most common third word.
    Rows with words = 0 hold in `a` parts of the language's number of words.
    """
    told = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = told.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stripes = told.mapInArrow(_stripes(1 + size // BUCKET_BYTES), STRIPES)
    return stripes.groupBy("lang", "bucket").applyInArrow(_merged(least), FOUND)


def collocations(docs: DataFrame, least: int = 10, subsumed: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score.

    docs has columns lang (null: und) and text (null: empty); further columns
    are not read, repeated rows count each time, and no rows give no phrases.
    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends,
    and into words at blanks.  `a` counts the phrase, `n` all words of the
    language, and `l` and `r` the two parts of the phrase at the cut where the
    score, a million times a * a / (l * r), is lowest.  Phrases that occur
    fewer than `least` times are left out, and so are those that lie inside a
    longer one which has at least `subsumed` percent of their count.  Ties go
    to the more common phrase, then to the first in byte order.
    """
    checkpoint_root(docs.sparkSession)
    found = phrase_counts(docs, least).checkpoint()
    totals = found.where("words = 0").groupBy("lang").agg(F.sum("a").alias("n"))
    known = bounded_broadcast(found.where("words > 0").select("lang", F.col("phrase").alias("_part"), F.col("a").alias("_f")))
    word = F.split("phrase", " ")
    inside = found.where("words = 3").groupBy("lang", F.array_join(F.slice(word, 2, 2), " ").alias("phrase")) \
        .agg(F.max("a").alias("_before"))
    whole = found.where("words > 1").join(inside, ["lang", "phrase"], "left") \
        .where(F.greatest("longer", F.coalesce("_before", F.lit(0))) * 100 < F.col("a") * subsumed)
    cuts = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .withColumn("_left", F.array_join(F.slice(word, F.lit(1), F.col("k")), " ")) \
        .withColumn("_right", F.array_join(F.slice(word, F.col("k") + 1, F.lit(3)), " "))
    for side, count in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(known.withColumnsRenamed({"_part": side, "_f": count}), ["lang", side])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                              "score")
