"""Near-duplicate vectors by a search of a pruned neighbour graph, built on overlapping shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.operators.graphs import connected_components
from scorestar.session import checkpoint_root

SHARD_ROWS = 1500
ROWS_AT_ONCE = 64
AUDITED = 256
#: No more vectors than about this many are audited, however few have links.
AUDITED_MOST = 1 << 14
#: How many audited vectors must have links before the share found among them counts.
EVIDENCE = 300
HASHES = 1 << 30
#: Components of the vectors that each task holds to compare its own with.
COMPONENTS_AT_ONCE = 1 << 22
#: Closest vectors and random ones among which a vector's neighbours are chosen, and how many it keeps.
CANDIDATES = 32
STRAYS = 4
NEIGHBOURS = 8
#: How much closer a kept neighbour must be to another candidate for that one to be dropped.
SLACK = 1.2
#: From how many of the closest vectors seen a search always goes on.
BEAM = 6
PAIRS_AT_ONCE = 1 << 14
#: Shards whose graphs are searched together.
ZONE_SHARDS = 4
LINKS = "node long, links long, near long"
#: In how many shards each vector lies, at first and after each audit that finds too little.
OVERLAPS = (2, 4, 8, 16, 32)


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors as unit rows in double precision."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Groups:
    """Labels of some vectors, joined as links between them and others turn up."""

    def __init__(self, labels: np.ndarray):
        self.labels, self.joined = labels.copy(), {}

    def _now(self, label: int) -> int:
        while label in self.joined:
            label = self.joined[label]
        return label

    def join(self, own: np.ndarray, hits: np.ndarray) -> None:
        """Join each of the labels `own` with those of the vectors that its row of `hits` marks; no row is empty."""
        if not len(own):
            return
        own = np.array([self._now(label) for label in own.tolist()])
        ends = np.iinfo(np.int64)
        apart = (np.where(hits, self.labels, ends.max).min(axis=1) != own) \
            | (np.where(hits, self.labels, ends.min).max(axis=1) != own)
        for i in np.flatnonzero(apart):
            first, *others = np.unique(np.append(self.labels[hits[i]], self._now(int(own[i])))).tolist()
            if others:
                self.joined |= dict.fromkeys(others, first)
                self.labels[np.isin(self.labels, others)] = first

    def rows(self, ids: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        """The links of `ids`, followed by the labels that were joined."""
        src, dst = (np.fromiter(x, np.int64, len(self.joined)) for x in (self.joined.keys(), self.joined.values()))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in ((ids, src), (links, np.zeros(len(src), np.int64)), (ids, dst))],
            ["node", "links", "near"])


def _nearest(rows: np.ndarray, centres: np.ndarray, most: int) -> np.ndarray:
    """The numbers of the `most` centres closest to each row, closest first."""
    sims = rows @ centres.T
    if most < len(centres):
        best = np.argpartition(-sims, most - 1, axis=1)[:, :most]
        return np.take_along_axis(best, np.argsort(-np.take_along_axis(sims, best, 1), axis=1, kind="stable"), 1)
    return np.argsort(-sims, axis=1, kind="stable")


def prune(rows: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Marks which of its candidate neighbours each vector keeps.

    `near` holds the candidates of each row, closest first.  One is dropped
    if a kept one is closer to it than the vector itself is, by the factor
    SLACK: the kept one leads there.  So few neighbours point in many directions.
    """
    own = 1 - np.einsum("ikd,id->ik", near, rows)
    covered = SLACK * (1 - near @ near.transpose(0, 2, 1)) <= own[:, None, :]
    left, kept = np.ones(own.shape, dtype=bool), np.zeros(own.shape, dtype=bool)
    for i in range(own.shape[1]):
        kept[:, i] = left[:, i] & (kept.sum(axis=1) < NEIGHBOURS)
        left &= ~(covered[:, i] & kept[:, i, None])
    return kept


def _pruned_lists(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the edges of a pruned graph over some vectors.

    Candidates are a vector's closest ones and a few drawn at random, which
    tie distant parts together.  Too many vectors are first dealt to
    overlapping parts, so the work per vector stays the same.
    """
    n, rng = len(rows), np.random.default_rng(len(rows))
    if n > 4 * SHARD_ROWS:
        centres = rows[rng.choice(n, min(256, 2 * n // SHARD_ROWS), replace=False)]
        member = np.concatenate([_nearest(rows[at:at + ROWS_AT_ONCE], centres, 2) for at in range(0, n, ROWS_AT_ONCE)])
        parts = [np.flatnonzero((member == i).any(axis=1)) for i in range(len(centres))]
        if max(map(len, parts)) < n:
            found = [(part[src], part[dst]) for part in parts if len(part) for src, dst in [_pruned_lists(rows[part])]]
            return tuple(np.concatenate(ends) for ends in zip(*found))
    edges = [(np.zeros(0, dtype=np.int64),) * 2]
    for at in range(0, n, ROWS_AT_ONCE) if n > 1 else ():
        block = np.arange(at, min(n, at + ROWS_AT_ONCE))
        sims = rows[block] @ rows.T
        sims[np.arange(len(block)), block] = -2
        most = min(CANDIDATES, n - 1)
        others = np.argpartition(-sims, most - 1, axis=1)[:, :most]
        others = np.concatenate([others, (block[:, None] + rng.integers(1, n, (len(block), STRAYS))) % n], axis=1)
        others = np.take_along_axis(others, np.argsort(-np.take_along_axis(sims, others, 1), axis=1, kind="stable"), 1)
        kept = prune(rows[block], rows[others])
        edges.append((np.repeat(block, kept.sum(axis=1)), others[kept]))
    return tuple(np.concatenate(ends) for ends in zip(*edges))


def graph_shard(shard: pa.Table) -> pa.Table:
    """The edges of a shard's pruned graph, in both directions, and its medoid as an edge to itself."""
    ids, rows = shard.column("node").to_numpy(), _matrix(shard.column("vector"))
    src, dst = _pruned_lists(rows)
    medoid = [int(np.argmax(rows @ rows.mean(axis=0)))]
    return pa.table({"node": ids[np.concatenate([src, dst, medoid])], "near": ids[np.concatenate([dst, src, medoid])]})


def _cosines(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cosines of pairs of unit rows, some pairs at a time."""
    parts = [np.einsum("ij,ij->i", rows[left[at:at + PAIRS_AT_ONCE]], rows[right[at:at + PAIRS_AT_ONCE]])
             for at in range(0, len(left), PAIRS_AT_ONCE)]
    return np.concatenate([np.zeros(0, rows.dtype), *parts])


class Graph:
    """Neighbour lists over some vectors: `near` from begin[i] to begin[i + 1] for vector i; `starts` are the medoids."""

    def __init__(self, rows: np.ndarray, begin: np.ndarray, near: np.ndarray, starts: np.ndarray):
        self.rows, self.rough = rows, rows.astype(np.float32)
        self.begin, self.near, self.starts = begin, near, starts

    def _next(self, who: np.ndarray, what: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """The neighbours of `what` that the searches `who` have not seen yet, as places in `seen`, which marks them."""
        count = self.begin[what + 1] - self.begin[what]
        ends, found, at = np.cumsum(count), [np.zeros(0, dtype=np.int64)], 0
        while at < len(ends):
            past = ends[at] - count[at]
            end = max(at + 1, int(np.searchsorted(ends, past + PAIRS_AT_ONCE, "right")))
            run, length = slice(at, end), count[at:end]
            place = np.arange(length.sum()) + np.repeat(self.begin[what[run]] - (ends[run] - length - past), length)
            pairs = np.repeat(who[run], length) * len(self.rows) + self.near[place]
            found.append(np.unique(pairs[~seen[pairs]]))
            seen[found[-1]] = True
            at = end
        return np.concatenate(found)

    def search(self, asked: np.ndarray, least: float) -> np.ndarray:
        """Marks for each vector `asked` which others the search finds at a cosine of `least` or more.

        A search starts at the medoids and at the vector itself, and goes on from
        the BEAM closest vectors seen so far.  Its range expands: it also goes
        on from every vector in range, however many there are.  The walk
        uses single precision; what it finds is verified in double.
        """
        every, n = np.arange(len(asked)), len(self.rows)
        hits, seen = np.zeros((len(asked), n), dtype=bool), np.zeros(len(asked) * n, dtype=bool)
        best = np.full((len(asked), BEAM), -2, dtype=np.float32)
        pairs = np.unique(np.concatenate([every * n + asked, np.add.outer(every * n, self.starts).ravel()]))
        seen[pairs] = True
        while len(pairs):
            who, what = np.divmod(pairs, n)
            sims = _cosines(self.rough, asked[who], what)
            close = np.flatnonzero(sims >= least - 1e-4)
            hits[who[close], what[close]] = _cosines(self.rows, asked[who[close]], what[close]) >= least
            order = np.lexsort((-sims, who))
            rank = np.arange(len(order)) - np.searchsorted(who[order], who[order])
            order, rank = order[rank < BEAM], rank[rank < BEAM]
            new = np.full_like(best, -2)
            new[who[order], rank] = sims[order]
            best = np.sort(np.concatenate([best, new], axis=1), axis=1)[:, -BEAM:]
            on = (sims >= best[who, 0]) | hits[who, what]
            pairs = self._next(who[on], what[on], seen)
        hits[every, asked] = False
        return hits


def search_shard(least: float) -> Callable[[pa.Table], pa.Table]:
    """Links of each vector of a zone: how many rows they reach, and labels that hold its groups together.

    The joined neighbour lists are followed as far as they stay in the zone.  A
    pair that several zones share counts in the first of them alone.  Pairs
    are counted a few vectors at a time and never held for the whole zone.
    """
    def search(shard: pa.Table) -> pa.Table:
        ids, rows = shard.column("node").to_numpy(), _matrix(shard.column("vector"))
        copies = shard.column("copies").to_numpy()
        numbers, member = _membership(shard.column("shards"))
        here = np.searchsorted(numbers, shard.column("shard")[0].as_py())
        lists = shard.column("neighbours").combine_chunks()
        src, dst = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        order = np.argsort(ids)
        place = order[np.minimum(np.searchsorted(ids, dst, sorter=order), len(ids) - 1)]
        starts, inside = np.unique(src[dst == ids[src]]), (ids[place] == dst) & (place != src)
        begin = np.append(0, np.cumsum(np.bincount(src[inside], minlength=len(ids))))
        graph = Graph(rows, begin, place[inside], starts)
        links, groups = np.zeros(len(ids), dtype=np.int64), Groups(ids)
        for at in range(0, len(ids), ROWS_AT_ONCE):
            hits = graph.search(np.arange(at, min(len(ids), at + ROWS_AT_ONCE)), least)
            linked = np.flatnonzero(hits.any(axis=1))
            groups.join(ids[at + linked], hits[linked])
            for i in linked:
                near, earlier = np.flatnonzero(hits[i]), member[at + i].copy()
                earlier[here:] = False
                links[at + i] = copies[near[~member[near][:, earlier].any(axis=1)]].sum()
        return pa.Table.from_batches([groups.rows(ids, links)])
    return search


def _membership(zones: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all zones that occur, in order, and which of them each vector lies in."""
    lists = zones.combine_chunks()
    numbers, which = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    member = np.zeros((len(lists), len(numbers)), dtype=bool)
    member[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), which] = True
    return numbers, member


def _assign(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Each vector with the numbers of its `overlap` closest centres."""
    @F.arrow_udf("array<int>")
    def closest(vectors: pa.Array) -> pa.Array:
        best = _nearest(_matrix(vectors), centres, overlap) if len(vectors) else np.zeros((0, overlap))
        return pa.array(best.astype(np.int32).tolist(), pa.list_(pa.int32()))
    return nodes.withColumn("parts", closest("vector"))


def link_vectors(nodes: DataFrame, least: float, overlap: int, rows: int) -> DataFrame:
    """node, links and near for distinct vectors (node, vector, copies), by a search of their graph.

    Each vector goes to the shards of its `overlap` closest centres.  Every shard
    builds a pruned graph, and a vector's neighbour lists from all its shards
    are joined.  Shards with close centres form a zone, and each
    zone's part of the joined graph is searched for all its vectors.
    """
    width = nodes.select(F.size("vector")).first()[0]
    count = min(-(-rows * overlap // SHARD_ROWS), max(1, COMPONENTS_AT_ONCE // width))
    if count <= overlap:
        count = 1
    drawn = nodes.where(F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(HASHES)) < HASHES * min(1, 1.2 * count / rows)) \
        .select("node", "vector").orderBy("node").limit(count).toArrow()
    centres = _matrix(drawn.column("vector")) if len(drawn) else np.ones((1, width))
    pivots = centres[:max(1, -(-rows * overlap // (SHARD_ROWS * ZONE_SHARDS)))]
    zones = F.lit([int(i) for at in range(0, len(centres), ROWS_AT_ONCE)
                   for i in _nearest(centres[at:at + ROWS_AT_ONCE], pivots, 1)[:, 0]])
    member = _assign(nodes, centres, min(overlap, len(centres))) \
        .withColumn("shards", F.array_distinct(F.transform("parts", lambda part: F.get(zones, part)))).checkpoint()
    edges = member.select("node", "vector", F.explode("parts").alias("part")) \
        .groupBy("part").applyInArrow(graph_shard, "node long, near long")
    lists = edges.groupBy("node").agg(F.collect_set("near").alias("neighbours"))
    return member.join(lists, "node").withColumn("shard", F.explode("shards")).drop("parts") \
        .groupBy("shard").applyInArrow(search_shard(least), LINKS)


def _slices(rows: int, most: int) -> Iterator[tuple[int, int]]:
    """Bounds of ever larger slices of the vectors' hashes: about AUDITED vectors at first, never more than `most`."""
    done, size = 0, AUDITED
    while done < rows:
        end = min(rows, done + min(size, most))
        yield HASHES * done // rows, HASHES * end // rows
        done, size = end, size * 8


def compare_slice(nodes: DataFrame, bounds: tuple[int, int], least: float) -> DataFrame:
    """node, links and near for one slice of the vectors marked `asked`, each compared with all of `nodes`.

    links is complete for the vectors of the slice.  Vectors not marked get
    the number of their links to the slice.  near ties groups together
    that `label` still keeps apart: a task returns as many such rows as it
    joined labels, however many pairs are linked.
    """
    place = F.pmod(F.xxhash64(F.lit(2), "node"), F.lit(HASHES))
    asked = nodes.where(F.col("asked") & (place >= bounds[0]) & (place < bounds[1])) \
        .select("node", "vector", "copies", "label").toArrow()
    ids, weights, labels = (asked.column(c).to_numpy() for c in ("node", "copies", "label"))
    queries = _matrix(asked.column("vector")) if len(asked) else None

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, groups = np.zeros(len(ids), dtype=np.int64), Groups(labels)
        nothing = np.zeros(0, dtype=np.int64)
        for batch in batches if len(ids) else ():
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE)):
                node, copies, own = (part.column(c).to_numpy() for c in ("node", "copies", "label"))
                hits = _matrix(part.column("vector")) @ queries.T >= least
                hits &= node[:, None] != ids
                linked = hits.any(axis=1)
                total += np.rint(copies[linked].astype(float) @ hits[linked]).astype(np.int64)
                groups.join(own[linked], hits[linked])
                other = linked & ~part.column("asked").to_numpy(zero_copy_only=False)
                if other.any():
                    yield Groups(nothing).rows(node[other], hits[other] @ weights)
        yield groups.rows(ids[total > 0], total[total > 0])

    return nodes.select("node", "vector", "copies", "label", "asked").mapInArrow(links, LINKS) \
        .groupBy("node", "near").agg(F.sum("links").alias("links")).select("node", "links", "near").checkpoint()


def _found_share(true: DataFrame, found: DataFrame) -> float:
    """Share of the true links of some vectors that were found."""
    true = true.where("links > 0").groupBy("node").agg(F.sum("links").alias("true_links"))
    found = found.groupBy("node").agg(F.sum("links").alias("links"))
    sums = true.join(found, "node", "left") \
        .agg(F.sum(F.least(F.coalesce("links", F.lit(0)), "true_links")), F.sum("true_links")).first()
    return sums[0] / sums[1]


def complete_crowds(nodes: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """`found` with all links of the vectors in groups of more than SHARD_ROWS vectors.

    Bounded neighbour lists and shards lose links inside such a group, so its vectors are
    compared with all others, slice by slice.  Links that were found never leave a
    group, so those of other vectors to these were missed and are added.
    """
    ties = found.select("node", F.lit(0).cast("long").alias("links"), "near")
    groups = connected_components(ties.select(F.col("node").alias("src"), F.col("near").alias("dst")))
    large = groups.groupBy("label").count().where(F.col("count") > SHARD_ROWS).select("label", F.lit(True).alias("asked"))
    nodes = nodes.select("node", "vector", "copies").join(groups.join(large, "label", "left"), "node", "left") \
        .withColumns({"label": F.coalesce("label", "node"), "asked": F.coalesce("asked", F.lit(False))}).checkpoint()
    crowd = nodes.where("asked").select("node")
    size, width = crowd.count(), nodes.select(F.size("vector")).first()[0]
    parts = [compare_slice(nodes, bounds, least) for bounds in _slices(size, max(AUDITED, COMPONENTS_AT_ONCE // width))]
    return reduce(DataFrame.unionByName, parts, found.join(crowd, "node", "left_anti").unionByName(ties)).checkpoint()


def find_links(nodes: DataFrame, least: float, recall: float, rows: int) -> tuple[DataFrame, float | None]:
    """node, links and near for distinct vectors (node, vector, copies), and the share of the links found.

    The share is that of audited vectors, which are compared with all others:
    as many as it takes for EVIDENCE of them to have links, AUDITED_MOST at most
    (None if none has any).  If the search of the graph misses too many links,
    large groups are completed; if that is not enough, the
    graph is built again with each vector in more shards.
    """
    nodes = nodes.withColumns({"label": F.col("node"), "asked": F.lit(True)})
    width = nodes.select(F.size("vector")).first()[0]
    true, linked = None, 0
    for bounds in _slices(rows, max(AUDITED, COMPONENTS_AT_ONCE // width)):
        part = compare_slice(nodes, bounds, least)
        true, linked = true.unionByName(part) if true else part, linked + part.where("links > 0").count()
        if linked >= EVIDENCE or bounds[1] * rows >= AUDITED_MOST * HASHES:
            break
    for overlap in OVERLAPS:
        found = link_vectors(nodes, least, overlap, rows).checkpoint()
        share = _found_share(true, found) if linked else None
        if linked and share < recall:
            found = complete_crowds(nodes, found, least)
            share = _found_share(true, found)
        if not linked or share >= recall or overlap * SHARD_ROWS >= rows * ZONE_SHARDS:
            break
    return found, share


def vector_groups(vectors: DataFrame, least: float = 0.9, recall: float = 0.98) -> DataFrame:
    """One row per vector (vec_id, embedding): n_links, component_id, kept and the audited recall.

    Vectors link if their cosine is `least` or more.  n_links counts the other
    rows linked directly; component_id is the smallest vec_id reachable by
    links; kept marks it.  Equal vectors are compared once and count as
    often as they occur.  Vectors of different lengths never link, nor do
    those that are null, zero or hold null or non-finite components.  If the audit finds less than `recall` of the links, large
    groups are completed by comparing their vectors with all others, and the graph is built
    again with each vector in more shards; the column recall tells what the last run reached.
    It is that of the vector length with the least, and null if no two different vectors link.
    """
    checkpoint_root(vectors.sparkSession)
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(good, F.lit(False)), F.col("embedding")).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")) \
        .checkpoint()
    lengths = nodes.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"), F.lit(None).cast("double").alias("recall"))
    parts = [find_links(nodes.where(F.size("vector") == r["length"]), least, recall, r["n"]) for r in lengths]
    found = reduce(DataFrame.unionByName, [links for links, _ in parts])
    share = min((share for _, share in parts if share is not None), default=None)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("near").alias("dst")))
    labelled = nodes.join(links, "node", "left").join(groups, "node", "left") \
        .select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"), "least_id", F.coalesce("label", "node").alias("label"))
    first = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    told = labelled.join(first, "label").select("node", "copies", "links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(told, "node", "left").select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"), F.lit(share).cast("double").alias("recall"))
