"""Remove byte strings that repeat anywhere in the corpus, by sorting suffixes at chosen positions.

A suffix array of all bytes would send 200 bytes for every byte of text.
Here only suffixes at positions chosen by content are sent: of the 32-byte
leads in any 200-byte string, the one with the least hash.  Equal strings
choose the same position, so they meet where suffixes with equal leads meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorestar.session import checkpoint_root

LENGTH = 200
LEAD = 32
#: How far before the lead a string that chose it can begin.
REACH = LENGTH - LEAD
AT_ONCE = 1 << 17
LEADS = "array<struct<place:int,lead:long>>"
SUFFIXES = "text_id long, place int, lead binary, look binary, before int, around binary"
SPANS = "text_id long, start long, end long"
#: Places with one lead that a task compares, in some 400 bytes each at most; more are dealt out to parts.
CROWD = 1_000_000
PART_ROWS = 20_000
#: Suffixes made or compared at once, and looks that a task remembers to have sent.
PLACES_AT_ONCE = 20_000
KNOWN_LOOKS = 300_000
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, BACK_POWERS = _powers(BASE, AT_ONCE + LENGTH), _powers(BACK, AT_ONCE + LENGTH)


def _lead_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the lead at each position."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * POWERS[:len(data)])])
    h = (sums[LEAD:] - sums[:-LEAD]) * BACK_POWERS[:len(data) - LEAD + 1]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def chosen_leads(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the leads that the 200-byte strings of a text choose."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    width = REACH + 1
    for at in range(0, len(text) - LENGTH + 1, AT_ONCE):
        data = np.frombuffer(text, np.uint8, offset=at, count=min(AT_ONCE + LENGTH - 1, len(text) - at))
        leads = _lead_hashes(data.astype(np.uint64))
        ranked = leads >> np.uint64(32) << np.uint64(32) | np.arange(len(leads), dtype=np.uint64)
        # The least of each `width` neighbours, from running minima within blocks of that width.
        blocks = np.concatenate([ranked, np.full(-len(ranked) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        strings = len(ranked) - width + 1
        best = np.minimum(ahead[:strings], behind[width - 1:width - 1 + strings]) & np.uint64(0xFFFFFFFF)
        best = best[np.concatenate([[True], np.diff(best) != 0])].astype(np.int64)
        places.append(best + at)
        hashes.append(leads[best])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return _thinned(places, np.concatenate(hashes)[first])


def _thinned(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places without the inner ones of long runs of one byte, where each place has the lead of the one before.

    A string inside such a run begins at its own place and repeats the next
    one (see `one_byte_runs`).  The first place stands for these strings, and
    the last ones are in strings that reach beyond the run.
    """
    if not len(places):
        return places, hashes
    again = np.concatenate([[False], (np.diff(places) == 1) & (hashes[1:] == hashes[:-1])])
    run = np.cumsum(~again)
    ends = np.append(np.flatnonzero(~again)[1:], len(places))
    keep = ~again | (np.arange(len(places)) >= ends[run - 1] - REACH - 1)
    return places[keep], hashes[keep]


def one_byte_runs(text: bytes) -> list[tuple[int, int]]:
    """Runs of one byte longer than a string: each string in them also begins one byte further."""
    changes = np.flatnonzero(np.diff(np.frombuffer(text, np.uint8))) + 1
    edges = np.concatenate([[0], changes, [len(text)]])
    long = np.flatnonzero(np.diff(edges) > LENGTH)
    return list(zip(edges[long].tolist(), edges[long + 1].tolist()))


def leads_of(texts: pa.Array) -> pa.Array:
    """The chosen leads of each text of a batch."""
    found = [chosen_leads(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([0, *(len(p) for p, _ in found)], dtype=np.int32)
    places = np.concatenate([p for p, _ in found] or [[]]).astype(np.int32)
    hashes = np.concatenate([h for _, h in found] or [[]]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(places), pa.array(hashes)], ["place", "lead"]))


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, list[int]]]:
    """(text_id, text, places) of a batch, with few places at a time."""
    for text_id, text, places in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
        if places.is_valid and len(places):
            text, places = text.as_py(), places.as_py()
            yield from ((text_id, text, places[at:at + PLACES_AT_ONCE]) for at in range(0, len(places), PLACES_AT_ONCE))


def _suffixes(thin: bool):
    """Turns (text_id, text, places) into the suffix at each place (200 bytes) with up to REACH bytes before it.

    `look` is a digest of these bytes.  If thin, a task sends the bytes of each
    look twice at most: a common passage costs few bytes, however often it occurs.
    """
    def rows(made: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*made), (
                pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()))],
            ["text_id", "place", "lead", "look", "before", "around"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        made = []
        for batch in batches:
            for text_id, text, places in _pieces(batch):
                for place in places:
                    before = min(place, REACH)
                    around = text[place - before:place + LENGTH]
                    look = xxhash.xxh3_128_digest(around, seed=before)
                    times = sent.get(look, 0)
                    sent[look] = times + 1
                    made.append((text_id, place, text[place:place + LEAD], look, before, None if thin and times > 1 else around))
                if len(made) >= PLACES_AT_ONCE:
                    yield rows(made)
                    made = []
                if len(sent) > KNOWN_LOOKS:
                    sent.clear()
        if made:
            yield rows(made)

    return run


def _strings(before: np.ndarray, around: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance before the lead: the suffixes with a whole string that begins there, and its digests."""
    width = REACH + LENGTH
    rows = np.zeros((width, len(around)), dtype=np.uint8)
    for i, (b, a) in enumerate(zip(before.tolist(), around)):
        rows[REACH - b:REACH - b + len(a), i] = np.frombuffer(a, np.uint8)
    after = np.array([len(a) for a in around]) - before
    one, top = np.uint64(1), POWERS[LENGTH - 1]
    digest = np.zeros(len(around), dtype=np.uint64)
    for row in rows[REACH:]:
        digest = digest * BASE + row + one
    for distance in range(REACH + 1):
        if distance:  # one byte in front comes in, the last one goes
            digest = (digest - rows[width - distance] - one) * BACK + (rows[REACH - distance] + one) * top
        whole = np.flatnonzero((before >= distance) & (after >= LENGTH - distance))
        yield distance, whole, digest[whole]


def repeated_around(before: np.ndarray, around: list[bytes], known: np.ndarray | None = None
                    ) -> tuple[np.ndarray, np.ndarray]:
    """The least and most bytes before its lead at which a repeated string begins; most is -1 if none does.

    For each distance, the strings that begin there are sorted by a digest and
    compared with their neighbours, or looked up among the `known` repeated ones.
    """
    least, most = np.full(len(around), REACH + LENGTH), np.full(len(around), -1)
    for distance, whole, digest in _strings(before, around):
        if known is None:
            order = np.argsort(digest)
            same = digest[order[1:]] == digest[order[:-1]]
            again = whole[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] \
                if len(order) else whole
        else:
            again = whole[np.isin(_at_distance(digest, distance), known)]
        least[again] = np.minimum(least[again], distance)
        most[again] = distance
    return least, most


def _at_distance(digest: np.ndarray, distance: int) -> np.ndarray:
    """Digests that differ for one string at two distances: near two leads, one occurrence would count twice."""
    return (digest ^ np.uint64(distance * 0xD6E8FEB86659FD93 % (1 << 64))).view(np.int64)


def _once(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """text_id, place, before and around of suffixes.

    Repeated rows of a table give the same suffixes: each text and place counts once.
    """
    text, place, before = (rows.column(c).to_numpy() for c in ("text_id", "place", "before"))
    _, once = np.unique(text * np.int64(1_000_003) + place, return_index=True)
    return text[once], place[once].astype(np.int64), before[once], rows.column("around").take(pa.array(once)).to_pylist()


def _look_spans(rows: pa.Table) -> pa.Table:
    """(text, start, end) of what repeats, from all suffixes with some leads.  Equal looks are compared once."""
    text, place = rows.column("text_id").to_numpy(), rows.column("place").to_numpy().astype(np.int64)
    _, once = np.unique(np.stack([text, place]), axis=1, return_index=True)
    looks = rows.column("look").combine_chunks().dictionary_encode().indices.to_numpy()
    shown = np.flatnonzero(rows.column("around").is_valid().to_numpy())
    _, first = np.unique(looks[shown], return_index=True)
    first = shown[first]
    before = rows.column("before").to_numpy()[first]
    around = rows.column("around").take(pa.array(first)).to_pylist()
    least, most = repeated_around(before, around)
    # A look at two places repeats whole: every string in it does.
    after = np.array([len(a) for a in around]) - before
    whole = (np.bincount(looks[once], minlength=len(first)) > 1) & (before + after >= LENGTH)
    least, most = np.where(whole, np.maximum(LENGTH - after, 0), least), np.where(whole, before, most)
    hit = once[most[looks[once]] >= 0]
    return pa.table({"text_id": text[hit], "start": place[hit] - most[looks[hit]], "end": place[hit] - least[looks[hit]] + LENGTH})


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, start, end) of what repeats, from suffixes sorted by their leads; a few leads at a time."""
    held, size, enough = [], 0, PLACES_AT_ONCE
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            rows = pa.Table.from_batches(held)
            last = pc.index(rows.column("lead"), rows.column("lead")[-1]).as_py()
            if last:
                yield from _look_spans(rows.slice(0, last)).to_batches()
            held = rows.slice(last).to_batches()
            size -= last
            enough = max(PLACES_AT_ONCE, 2 * size)
    if size:
        yield from _look_spans(pa.Table.from_batches(held)).to_batches()


def _part_strings(rows: pa.Table) -> pa.Table:
    """The distinct strings around the leads of one part, with how often each occurs there."""
    _, _, before, around = _once(rows)
    found = np.concatenate([_at_distance(digest, distance) for distance, _, digest in _strings(before, around)])
    strings, n = np.unique(found, return_counts=True)
    return pa.table({"part": np.full(len(strings), rows.column("part")[0].as_py()), "string": strings, "n": n})


def _part_spans(rows: pa.Table, repeated: pa.Table) -> pa.Table:
    """(text, start, end) of the repeated strings in one part."""
    if not len(rows) or not len(repeated):
        return pa.table({c: np.zeros(0, np.int64) for c in ("text_id", "start", "end")})
    text, place, before, around = _once(rows)
    least, most = repeated_around(before, around, repeated.column("string").to_numpy())
    hit = most >= 0
    return pa.table({"text_id": text[hit], "start": (place - most)[hit], "end": (place - least)[hit] + LENGTH})


def common_spans(suffixes: DataFrame) -> DataFrame:
    """(text, start, end) of what repeats, from suffixes with very common leads, dealt out by `part`.

    Only distinct strings and their counts leave a part; the repeated ones
    come back to every part that holds them.
    """
    suffixes = suffixes.checkpoint()
    repeated = suffixes.groupBy("part").applyInArrow(_part_strings, "part long, string long, n long") \
        .groupBy("string").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts")) \
        .where("n > 1").select(F.explode("parts").alias("part"), "string")
    return suffixes.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_part_spans, SPANS)


def cut(text: bytes | None, spans: list[dict] | None, copied: bool) -> dict:
    """A text without its repeated spans: n_bytes, n_removed, n_spans and what is kept."""
    text = text or b""
    if copied and len(text) >= LENGTH:
        spans = [{"start": 0, "end": len(text)}]
    kept, at, runs, removed = [], 0, 0, 0
    for start, end in sorted([*((s["start"], s["end"]) for s in spans or []), *one_byte_runs(text)]):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    return {"n_bytes": len(text), "n_removed": removed, "n_spans": runs, "kept": b"".join([*kept, text[at:]])}


def remove_repeated(docs: DataFrame, digest: bool = False) -> DataFrame:
    """The documents with n_bytes, n_removed, n_spans and kept (binary, the remaining bytes).

    Removes every byte that a 200-byte string covers which also begins anywhere
    else in the corpus, in the same text or another; texts are compared as
    UTF-8 bytes and strings never span two texts.  Null texts count as empty;
    a text under 200 bytes stays whole.  With digest=True, kept_sha256 (hex)
    stands in place of kept.  Rows with equal texts of 200 bytes or more lose
    everything, as each repeats the other.
    """
    checkpoint_root(docs.sparkSession)
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256" if digest else "kept"]
    columns = [c for c in docs.columns if c not in names]
    keyed = docs.select(F.xxhash64("text").alias("text_id"), "text", *[
        F.col(c).alias(f"_{c}") for c in columns if c != "text"])
    copies = keyed.groupBy("text_id").agg(F.count(F.lit(1)).alias("_copies"), F.min("_doc_id").alias("_first"))
    leads = docs.select(F.xxhash64("text").alias("text_id"), F.explode(F.arrow_udf(leads_of, LEADS)("text")).alias("at")) \
        .select("text_id", "at.place", "at.lead")
    # A lead at two places: in two different texts, or twice in one.  Copies of a text count once.
    spot = F.xxhash64("text_id", "place")
    again = leads.groupBy("lead").agg(F.min(spot).alias("_a"), F.max(spot).alias("_b"), F.count(F.lit(1)).alias("_n")) \
        .where("_a <> _b").select("lead", F.when(F.col("_n") > CROWD, F.ceil(F.col("_n") / PART_ROWS)).alias("_parts"))
    common = F.collect_set(F.when(F.col("_parts").isNotNull(), F.struct("place", "_parts")))
    places = leads.join(again, "lead").groupBy("text_id").agg(
        F.collect_set(F.when(F.col("_parts").isNull(), F.col("place"))).alias("_places"),
        F.when(F.count("_parts") > 0, common).alias("_common"))
    facts = copies.join(places, "text_id", "left").checkpoint()
    known = keyed.join(facts.drop("_common"), "text_id")
    # Copies give no suffixes.  As a filter, this would join by doc_id too and shuffle the texts once more.
    own = F.when(F.col("_doc_id").eqNullSafe(F.col("_first")), F.col("_places"))
    suffixes = known.where("_places IS NOT NULL").select("text_id", "text", own.alias("_own")) \
        .mapInArrow(_suffixes(thin=True), SUFFIXES)
    spans = suffixes.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(_spans, SPANS)
    crowded = facts.where("_common IS NOT NULL").select("text_id", "_first", "_common")
    if not crowded.isEmpty():
        shared = keyed.join(crowded, "text_id").where(F.col("_doc_id").eqNullSafe(F.col("_first"))) \
            .select("text_id", "text", F.col("_common.place").alias("_own")).mapInArrow(_suffixes(thin=False), SUFFIXES)
        parts = crowded.select("text_id", F.explode("_common").alias("at")).select("text_id", "at.place", "at._parts")
        part = F.xxhash64("lead", F.pmod(F.xxhash64("text_id", "place"), F.col("_parts")))
        spans = spans.unionByName(common_spans(
            shared.join(parts, ["text_id", "place"]).select("text_id", "place", "before", "around", part.alias("part"))))
    spans = spans.groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    kind = "string" if digest else "binary"

    @F.arrow_udf(f"struct<n_bytes:long,n_removed:long,n_spans:long,kept:{kind}>")
    def cuts(texts: pa.Array, spans: pa.Array, copied: pa.Array) -> pa.Array:
        out = []
        for text, own, copy in zip(texts.cast(pa.binary()), spans, copied):
            out.append(cut(text.as_py(), own.as_py(), copy.as_py()))
            if digest:
                out[-1]["kept"] = hashlib.sha256(out[-1]["kept"]).hexdigest()
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                        ("kept", pa.string() if digest else pa.binary())]))

    told = copies.select("text_id", (F.col("_copies") > 1).alias("_copied")).join(spans, "text_id", "left")
    done = keyed.join(told, "text_id").withColumn("_cut", cuts("text", "_spans", "_copied"))
    return done.select(*[F.col(c if c == "text" else f"_{c}").alias(c) for c in columns],
                       *[F.col(f"_cut.{c}") for c in names[:3]], F.col("_cut.kept").alias(names[3]))
