"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

A document is its set of distinct word shingles.  In a SuperMinHash signature every
shingle visits the slots in an order of its own and brings the value ``step +
fraction``, so each step fills different slots.  That lowers the variance, and a
document is finished as soon as no later step can lower any slot.

Documents with the same set form a class and are compared once, through one
representative.  Classes that agree in a whole band of slots are candidates, and
candidates are verified on their full sets.  Verified links are joined to groups by
union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import (lower_ascii, mix, pieces, span_hashes, text_buffer, word_spans)

SLOTS = 251  # prime, so that every stride visits all slots
#: Chance of missing a pair at the threshold because no band agrees.
MISSED = 1e-5
GROUP = 2048


def band_rows(similarity: float) -> int:
    """The longest bands in which pairs of at least this similarity still meet."""
    return next((r for r in range(12, 1, -1) if (1 - similarity**r) ** (SLOTS // r) <= MISSED), 1)


def least_shared(similarity: float, deviations: int) -> int:
    """Slots that such pairs share at least, but for chances beyond so many standard deviations."""
    return int(SLOTS * similarity - deviations * (SLOTS * similarity * (1 - similarity)) ** 0.5)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of all texts in a row, sorted within each text, and the
    text numbers' offsets.  A shorter text is one shingle; one without words has none."""
    data, offsets = text_buffer(texts)
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), np.where(counts >= width, counts - width + 1, counts > 0))
    begun = np.cumsum(np.where(counts >= width, counts - width + 1, counts > 0))
    at = np.arange(len(owner)) - (np.append(0, begun)[owner]) + first[owner]
    total = np.zeros(len(owner), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for j in range(width):
        here = np.where(at + j < first[owner + 1], padded[at + j], np.uint64(0))
        total = total * np.uint64(0x9E3779B97F4A7C13) + here
    total = mix(total, 5)
    cuts = np.append(0, begun)
    sets = [np.unique(total[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    sizes = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)
    return (np.concatenate(sets) if sets else total), sizes


def signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set; sets lie in a row, ``sizes`` are their offsets."""
    count = len(sizes) - 1
    out = np.full(count * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(count), np.diff(sizes))
    start = (mix(elements, 11) % np.uint64(SLOTS)).astype(np.int64)
    stride = (mix(elements, 12) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for step in range(SLOTS):
        if not len(owner):
            break
        value = (np.uint64(step) << np.uint64(52)) | (mix(elements, 100 + step) >> np.uint64(12))
        np.minimum.at(out, owner * SLOTS + (start + step * stride) % SLOTS, value)
        # A later step brings larger values only: sets whose slots are all filled are done.
        done = out.reshape(count, SLOTS).max(axis=1) < np.uint64(step + 1) << np.uint64(52)
        keep = ~done[owner]
        if not keep.all():
            owner, elements, start, stride = owner[keep], elements[keep], start[keep], stride[keep]
    return out.reshape(count, SLOTS)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` slots."""
    count = SLOTS // rows
    bands = signature[:, :rows * count].reshape(-1, count, rows)
    key = np.repeat(np.arange(count, dtype=np.uint64)[None], len(bands), axis=0)
    for row in range(rows):
        key = mix(key * np.uint64(31) + bands[:, :, row])
    return key.view(np.int64)


def describe(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """``doc``, set size ``n``, set digest, band keys and a short form of the signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                elements, sizes = shingles(piece.column("text"), width)
                signature = signatures(elements, sizes)
                sums = [np.append(np.uint64(0), np.cumsum(mix(elements, s)))for s in (21, 22)]
                total = [(s[sizes[1:]] - s[sizes[:-1]]).view(np.int64) for s in sums]
                short = (mix(signature, 31) >> np.uint64(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc"), pa.array(np.diff(sizes)), pa.array(total[0]), pa.array(total[1]),
                    pa.array(list(band_keys(signature, rows)), pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in short], pa.binary())], names)

    names = ["doc", "n", "d1", "d2", "bands", "short"]
    return docs.mapInArrow(run, "doc long, n long, d1 long, d2 long, bands array<long>, short binary")


def by_key(rows: DataFrame, key: str, handle, schema: str) -> DataFrame:
    """Apply ``handle`` to the rows of each key as a stream, at most ``GROUP`` rows at a time.

    A longer group comes in parts, each led by the first row of the group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if group and (row[key] != group[0][key] or len(group) >= GROUP):
                    found += handle(group)
                    group = group[:1] if row[key] == group[0][key] else []
                group.append(row)
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=names)
        if group and (found := handle(group)):
            yield pa.RecordBatch.from_pylist(found, schema=names)

    names = pa.schema([(x.split()[0], pa.int64()) for x in schema.split(", ")])
    return rows.repartition(F.col(key)).sortWithinPartitions(key, "doc").mapInArrow(run, schema)


def short_forms(group: list[dict], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a group, and which members may be similar to its hub: the member
    that agrees most with the others.  Hubs are compared more widely than other members.  The hub
    itself comes first in the second result."""
    short = np.frombuffer(b"".join(r["short"] for r in group), np.uint8).reshape(len(group), -1)
    probe = short[np.linspace(0, len(group) - 1, min(32, len(group))).astype(int)]
    hub = int(np.argmax(sum((short == p).sum(axis=1) for p in probe)))
    near = np.flatnonzero((short == short[hub]).sum(axis=1) >= least_shared(similarity, 7))
    return short, np.append(hub, near[near != hub])


def hub_pairs(group: list[dict], similarity: float) -> list[dict]:
    """Pair the hub of a group with all that may be similar to it."""
    _, (hub, *near) = short_forms(group, similarity)
    return [{"a": group[hub]["doc"], "b": group[i]["doc"]} for i in near]


def cross_pairs(group: list[dict], similarity: float) -> list[dict]:
    """Pair members of different components that may be similar and aren't both paired with the hub."""
    component = np.array([r["component"] for r in group])
    if (component == component[0]).all():
        return []
    short, near = short_forms(group, similarity)
    apart = np.ones(len(group), bool)
    apart[near] = False
    out = []
    for i in np.flatnonzero(apart):
        like = ((short == short[i]).sum(axis=1) >= least_shared(similarity, 4)) & (component != component[i])
        out += [{"a": group[i]["doc"], "b": group[j]["doc"]} for j in np.flatnonzero(like)]
    return out


def tile_pairs(group: list[dict], similarity: float) -> list[dict]:
    """Pair the outsiders of a tile with its members of other components that may be similar."""
    short = np.frombuffer(b"".join(r["short"] for r in group), np.uint8).reshape(len(group), -1)
    component, outside = np.array([r["component"] for r in group]), np.array([r["outside"] for r in group])
    members, out = np.flatnonzero(outside == 0), []
    for i in np.flatnonzero(outside):
        like = ((short[members] == short[i]).sum(axis=1) >= least_shared(similarity, 4)) & (
            component[members] != component[i])
        out += [{"a": group[i]["doc"], "b": group[j]["doc"]} for j in members[like]]
    return out


def tiles(named: DataFrame) -> DataFrame:
    """The members of groups that are too large for one task, dealt so that every two of them
    from different components meet.

    Members of a group's largest component needn't be compared with each other, so one
    side are only the others: the outsiders.  Both sides are dealt into blocks, and every
    pair of blocks is a tile.
    """
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.ceil(F.sum("n") / (GROUP / 4)).alias("inner"),
                                    F.ceil((F.sum("n") - F.max("n")) / (GROUP / 4)).alias("outer"))
    rows = named.join(main.where("outer > 0"), "key")
    place = F.xxhash64("doc")
    inner = rows.withColumns({"x": F.pmod(place, "inner"), "outside": F.lit(0),
                              "y": F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") - 1))})
    outer = rows.where("component <> main").withColumns({
        "y": F.pmod(place, "outer"), "outside": F.lit(1),
        "x": F.explode(F.sequence(F.lit(0).cast("long"), F.col("inner") - 1))})
    return inner.unionByName(outer).select(F.xxhash64("key", "x", "y").alias("tile"), "doc", "component", "short",
                                           "outside")


def compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """For each pair (a, b): ``linked``, whether their full sets have at least ``percent`` of
    their union in common; ``size`` of the set of b; and the elements that only one has."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                elements, sizes = shingles(piece.column("text"), width)
                yield pa.RecordBatch.from_pydict({"doc": piece.column("doc"), "elements": pa.array(
                    [elements[a:b].tobytes() for a, b in zip(sizes[:-1], sizes[1:])], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, size, apart = [], [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                only = np.setxor1d(x, y, assume_unique=True)
                total = len(x) + len(y)
                linked.append(100 * (total - len(only)) >= percent * (total + len(only)))
                size.append(len(y))
                apart.append(only.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()),
                                              pa.array(size, pa.int64()), pa.array(apart, pa.binary())],
                                             ["a", "b", "linked", "size", "apart"])

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = stored(texts.join(involved, "doc", "left_semi").mapInArrow(full, "doc long, elements binary"), "sets")
    sided = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("elements").alias("x")), "a")
             .join(sets.select(F.col("doc").alias("b"), F.col("elements").alias("y")), "b"))
    return stored(sided.select("a", "b", "x", "y").mapInArrow(
        compare, "a long, b long, linked boolean, size long, apart binary"), "compared")


def links_around_hubs(found: DataFrame, percent: int) -> DataFrame:
    """Links between documents paired with the same hub, of which one isn't linked to it.

    How two sets differ follows from how each differs from the hub's.  If the first
    isn't linked to the hub, the two can only be linked by differing from it alike,
    so the first's few differing elements are looked up in those of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, alone, groups = None, [], Groups()
        for batch in batches:
            hubs = batch.column("a").to_numpy()
            for part in np.split(np.arange(len(hubs)), np.flatnonzero(np.diff(hubs)) + 1):
                if not len(part):
                    continue
                if hubs[part[0]] != hub:
                    hub, alone = hubs[part[0]], []
                rows = batch.slice(part[0], len(part))
                doc, size = rows.column("b").to_numpy(), rows.column("size").to_numpy()
                data, offsets = text_buffer(rows.column("apart"))
                elements, cuts = data.view(np.uint64), offsets // 8
                owner = np.repeat(np.arange(len(doc)), np.diff(cuts))
                free = np.flatnonzero(~np.asarray(rows.column("linked").to_pylist(), bool))
                alone += [(doc[i], size[i], elements[cuts[i]:cuts[i + 1]].copy()) for i in free]
                for name, n, own in alone:
                    at = np.minimum(np.searchsorted(own, elements), len(own) - 1)
                    alike = np.bincount(owner[own[at] == elements], minlength=len(doc))
                    only, total = len(own) + np.diff(cuts) - 2 * alike, n + size
                    for other in doc[(100 * (total - only) >= percent * (total + only)) & (doc != name)]:
                        groups.join(int(name), int(other))
        yield from groups.links()

    # Those not linked to their hub come first: all others are compared with them.
    return found.repartition("a").sortWithinPartitions("a", "linked").mapInArrow(run, "a long, b long")


class Groups:
    """Union-find: the smallest member stands for its group."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.setdefault(x, x)) != x:
            self.parent[x] = x = self.parent[up]
        return x

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.root(a), self.root(b)))
        self.parent[high] = low

    def links(self) -> Iterator[pa.RecordBatch]:
        """One link for every member but the smallest of each group."""
        links = [(x, root) for x in list(self.parent) if (root := self.root(x)) != x]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, reduced to one for each document."""
    groups = Groups()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            groups.join(a, b)
    yield from groups.links()


def components(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: every linked document but the smallest of its group, and that smallest one.

    After union-find within tasks, each round ties the larger neighbours of every
    node to its smallest, then the smaller ones, until nothing changes.
    """
    links, before = stored(links.mapInArrow(forest, "a long, b long"), "links"), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        ties = links.join(low, "a").select("m", F.explode(F.array("a", "b")).alias("a"))
        links = stored(ties.where("a <> m").select("a", F.col("m").alias("b")).distinct(), "links")
    return links


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` of their union.  ``component_id`` is the smallest id that links
    reach, and ``kept`` marks that document.  Texts that are NULL or have no words
    are linked with nothing.  Rows without an id are left unlinked, with a NULL
    component, and kept; repeated rows count as copies and all have the same flags.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    every = stored(describe(texts, width, band_rows(percent / 100)), "signatures")
    usable = every.where("n > 0 and doc is not null")
    # The bands of a class are those of any member.
    classes = stored(usable.groupBy("d1", "d2", "n").agg(
        F.min("doc").alias("doc"), F.first("bands").alias("bands"), F.first("short").alias("short")), "classes")
    keyed = classes.select("doc", F.explode("bands").alias("key"))
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "shared-bands")
    members = stored(keyed.join(shared, "key"), "members")
    described = members.join(classes.select("doc", "short"), "doc")

    pairs = stored(by_key(described, "key", partial(hub_pairs, similarity=percent / 100), "a long, b long").distinct(), "pairs")
    found = compared(pairs, texts, width, percent)
    links = found.where("linked").select("a", "b").unionByName(links_around_hubs(found, percent))
    group = lambda links: components(links).select(F.col("a").alias("doc"), F.col("b").alias("component"))
    groups = group(links)
    # Members of a band that aren't similar to its hub may be similar to each other.
    named = described.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    small, large = named.where(F.col("members") <= GROUP), named.where(F.col("members") > GROUP)
    rest = by_key(small, "key", partial(cross_pairs, similarity=percent / 100), "a long, b long")
    if shared.where(F.col("members") > GROUP).limit(1).count():
        rest = rest.unionByName(by_key(tiles(large), "tile", partial(tile_pairs, similarity=percent / 100),
                                       "a long, b long"))
    rest = stored(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    if rest.limit(1).count():
        more = compared(rest, texts, width, percent).where("linked").select("a", "b")
        groups = group(more.unionByName(groups.select(F.col("doc").alias("a"), F.col("component").alias("b"))))

    heads = stored(classes.join(groups, "doc", "left").select(
        "d1", "d2", F.col("n").alias("size"), F.coalesce("component", "doc").alias("component_id")), "heads")
    out = every.join(heads, (every.d1 == heads.d1) & (every.d2 == heads.d2) & (every.n == heads["size"])
                     & every.doc.isNotNull(), "left")
    component = F.coalesce("component_id", "doc")
    return out.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))
