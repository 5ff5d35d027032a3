"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorestar.operators.graphs import connected_components
from scorestar.session import checkpoint_root

SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 16
NUMBER_AT = 48  # a search key's number stands above the bits of its segments


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased;
    shingles are `shingle` consecutive words joined by one space (all words if
    there are fewer), repeats included.  A bit is set if over half the
    shingles' hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    ends = ends[min(shingle, len(words)) - 1:] - 1
    spans = list(zip(starts.tolist(), ends.tolist()))  # the last words start no shingle
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = b"".join([xxhash.xxh64_digest(joined[s:e], SEED) for s, e in spans[at:at + HASHES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column | str, shingle: int = 4) -> Column:
    """The fingerprint of every text of a column."""
    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())
    return of_batch(text)


class SegmentKeys:
    """Search keys that any two fingerprints within `distance` bits share at least once.

    The 64 bits are cut into 2 x distance segments on a ring.  By the
    pigeonring principle, two fingerprints that differ in at most `distance`
    bits have a start segment from which every chain of l consecutive segments
    differs in at most l/2 bits.  So the start segment is equal, at most one
    bit differs within three segments and at most two within five: of the four
    segments after the start, two are equal.  A key is a start with such equal
    segments; `keys` is a small set that serves every way to spread the
    differing bits.
    """

    def __init__(self, distance: int):
        if not 1 <= distance <= 6:
            raise ValueError("distance must be 1 to 6 bits")
        self.distance, self.segments = distance, 2 * distance
        cuts = [round(BITS * i / self.segments) for i in range(self.segments + 1)]
        self.parts = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
        self.keys = self._cover()

    def _spreads(self, left: int, segments: int) -> Iterator[tuple[int, ...]]:
        if not segments:
            yield ()
            return
        for d in range(left + 1):
            for rest in self._spreads(left - d, segments - 1):
                yield d, *rest

    def _within_budget(self, spread: tuple[int, ...], start: int) -> bool:
        total = 0
        for length in range(1, self.segments + 1):
            total += spread[(start + length - 1) % self.segments]
            if 2 * total > length:
                return False
        return True

    def _cover(self) -> list[tuple[int, ...]]:
        """Greedy choice of keys: (start, equal segments after it)."""
        after = range(1, min(5, self.segments))
        equal = min(3, self.segments - self.distance) - 1
        serves: dict[tuple[int, ...], set] = {}
        spreads = set(self._spreads(self.distance, self.segments))
        for spread in spreads:
            for start in range(self.segments):
                if self._within_budget(spread, start):
                    same = [(start + j) % self.segments for j in after
                            if not spread[(start + j) % self.segments]]
                    for others in combinations(same, equal):
                        serves.setdefault((start, *others), set()).add(spread)
        keys = []
        while spreads:
            best = max(sorted(serves), key=lambda k: len(serves[k] & spreads))
            keys.append(best)
            spreads -= serves[best]
        return keys

    def column(self, value: str) -> Column:
        """An array with the fingerprint's value under each key; the key's number comes first."""
        def under(number: int, key: tuple[int, ...]) -> Column:
            out, filled = F.lit(number << NUMBER_AT), 0
            for part in key:
                at, width = self.parts[part]
                segment = F.shiftrightunsigned(F.col(value), at).bitwiseAND(F.lit((1 << width) - 1))
                out, filled = out.bitwiseOR(F.shiftleft(segment, filled)), filled + width
            return out
        return F.array(*[under(i, k) for i, k in enumerate(self.keys)])

    def chains(self, key: int) -> list[tuple[np.uint64, int]]:
        """Masks of the chains from a key's start, with the bits that may differ in each."""
        start, masks, mask = self.keys[key >> NUMBER_AT][0], [], 0
        for length in range(1, self.segments + 1):
            at, width = self.parts[(start + length - 1) % self.segments]
            mask |= ((1 << width) - 1) << at
            if length % 2 and length > 1:
                masks.append((np.uint64(mask), length // 2))
        return [*masks, (np.uint64((1 << BITS) - 1), self.distance)]


def spanning_links(values: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]
                   ) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever `near` connects: each value is reached once.

    Yields (value, values newly reached from it), so n values give at most
    n - 1 links, however many pairs are near each other.
    """
    rest = values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            reached = near(value, rest)
            if len(reached):
                yield value, rest[reached]
                queue.extend(rest[reached])
                rest = np.delete(rest, reached)


def _near(chains: list[tuple[np.uint64, int]]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def near(value: np.ndarray, others: np.ndarray) -> np.ndarray:
        differing, at = others ^ value, None
        for mask, budget in chains:
            ok = np.flatnonzero(np.bitwise_count(differing & mask) <= budget)
            differing, at = differing[ok], ok if at is None else at[ok]
        return at
    return near


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(key, values) for each key with several values, from batches sorted by key."""
    key, held = None, []
    for batch in batches:
        keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        several = np.flatnonzero(ends - starts > 1).tolist()
        for i in sorted({0, len(starts) - 1, *several}) if len(keys) else []:
            s, e = starts[i], ends[i]
            if keys[s] != key:
                if sum(map(len, held)) > 1:
                    yield key, np.concatenate(held)
                key, held = keys[s], []
            held.append(values[s:e])
    if sum(map(len, held)) > 1:
        yield key, np.concatenate(held)


@lru_cache(maxsize=8)
def segment_keys(distance: int) -> SegmentKeys:
    return SegmentKeys(distance)


def fingerprint_links(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that connect all within `distance` bits.

    Every pair within the distance is joined by a path of links, each of
    which is itself within the distance; a group of near copies gives links in
    proportion to its fingerprints, not to its pairs.
    """
    search = segment_keys(distance)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, values in _runs(batches):
            for value, reached in spanning_links(values, _near(search.chains(int(key)))):
                src = np.full(len(reached), value, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(src.view(np.int64)), pa.array(reached.view(np.int64))], ["src", "dst"])

    keyed = fingerprints.select(F.explode(search.column("fingerprint")).alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(links, "src long, dst long").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most `distance` bits are linked;
    component_id is the smallest doc_id reachable over links.  Null, empty and
    blank texts have fingerprint zero and are linked like any other.  Repeated
    rows give repeated results; an empty table gives none.  Only doc_id and
    text are read, so further columns may have any name.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint_column("text", shingle).alias("fingerprint")).checkpoint()
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    linked = connected_components(fingerprint_links(smallest, distance))
    labelled = smallest.join(linked, smallest["fingerprint"] == linked["node"], "left") \
        .select("fingerprint", "_first", F.coalesce("label", "fingerprint").alias("_label"))
    first = labelled.groupBy("_label").agg(F.min("_first").alias("component_id"))
    groups = labelled.join(first, "_label").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one row left of each group of near copies: that with the smallest doc_id.

    Of several rows with that doc_id, one stays.  Rows without a doc_id can't
    stand for a group and leave only if their group has another.
    """
    groups = simhash_groups(docs, shingle, distance)
    firsts = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    kept = docs.select(F.struct("*").alias("doc")).join(
        firsts.select(F.col("doc_id").alias("_id"), "_rows"), F.col("doc.doc_id").eqNullSafe(F.col("_id")))
    once = kept.where("_rows = 1").select("doc.*")
    repeated = kept.where("_rows > 1").dropDuplicates(["_id"]).select("doc.*")
    return once.unionByName(repeated)
