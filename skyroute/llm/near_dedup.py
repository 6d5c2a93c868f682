"""Near-duplicate documents by an LSH forest of MinHash signatures, with every link confirmed.

A document is the set of its word shingles. Documents with the same set form a class and are searched
once. Every tree of the forest sorts the classes by its own sequence of minimum hashes. Neighbours in
that order with a long enough common prefix are candidates: they form a region. The depth adapts to the
region: where too many share a prefix, longer ones split them. All pairs within a region are compared
on their full shingle sets inside one task, which reports only what connects them, not the pairs.

Splitting a crowded region can part similar documents. So its documents are searched a second time, by
an exact join: with all shingles ordered by rarity, a similar pair must share one of its first few. Only
pairs that the first search left in different groups are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import save_scratch
from .components import connected_components
from .skew import with_group_values
from .text import ODD, Powers, blocks, column_bytes, mix, shingle_sets

#: Two documents with similarity s share no first prefix with a chance of (1 - s**4)**TREES:
#: 3e-5 for 0.8, less than 1e-6 for 0.85.
TREES = 20
#: Minimum hashes that neighbours share at least, and those that an order goes by.
SHARED, DEPTH = 4, 8
REGION_ROWS = 1000
#: Frequencies of shingles are counted by the first bits of their hashes. They only set the order.
COUNTED_BITS = 20


def signatures(sets: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit hash of each set, and its place in the order of every tree (0 for empty sets).

    A place is two numbers, each with 16 bits of ``SHARED`` minimum hashes.
    """
    full = np.flatnonzero(np.diff(edges))
    same = np.zeros((len(edges) - 1, 2), np.uint64)
    places = np.zeros((len(edges) - 1, 2, TREES), np.uint64)
    if len(full):
        same[full, 0] = np.add.reduceat(mix(sets), edges[full])
        same[full, 1] = np.add.reduceat(mix(sets ^ ODD), edges[full])
        seeds = mix(np.arange(1, 2 * TREES * SHARED + 1, dtype=np.uint64) * ODD).reshape(-1, 2)
        least = np.stack([np.minimum.reduceat((sets ^ x) * (m | np.uint64(1)), edges[full]) for x, m in seeds], axis=1)
        least = mix(least) >> np.uint64(48)
        for depth in range(DEPTH):
            minima = (np.arange(TREES) * SHARED + depth) % least.shape[1]
            places[full, depth // SHARED] |= least[:, minima] << np.uint64(48 - 16 * (depth % SHARED))
    return same, places


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, same, first, rest) of every document; ``same`` is NULL for an empty set.

    ``first`` and ``rest`` hold the two numbers of its place in each tree.
    """
    fields = [docs.schema["id"], T.StructField("n_shingles", T.LongType()), T.StructField("same", T.BinaryType())]
    fields += [T.StructField(n, T.ArrayType(T.LongType())) for n in ("first", "rest")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in blocks(offsets):
                sets, edges = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers, size)
                same, places = signatures(sets, edges)
                n = np.diff(edges)
                at = np.arange(0, (b - a + 1) * TREES, TREES, dtype=np.int32)
                columns = [batch.column(0).slice(a, b - a), pa.array(n), pa.array([s.tobytes() if k else None for s, k in zip(same, n)], pa.binary())]
                columns += [pa.ListArray.from_arrays(at, np.ascontiguousarray(places[:, half]).view(np.int64).reshape(-1)) for half in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.mapInArrow(run, T.StructType(fields))


def common_prefixes(tree: np.ndarray, first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """How many minimum hashes each sorted row shares with the row before, 0 if fewer than ``SHARED``."""
    out = np.zeros(len(tree), np.int64)
    differ = (rest[1:] ^ rest[:-1]).view(np.uint64)
    longer = sum((differ >> np.uint64(bits) == 0).astype(np.int64) for bits in (48, 32, 16, 0))
    out[1:] = np.where((tree[1:] == tree[:-1]) & (first[1:] == first[:-1]), SHARED + longer, 0)
    return out


def cut(shared: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the regions of sorted rows, and which rows are in crowded ones.

    A region is as shallow as ``most`` rows allow. Where more share the full depth, their order is
    cut into pieces that overlap in one row.
    """
    n, regions = len(shared), []
    left, crowded = np.ones(n, bool), np.zeros(n, bool)
    for depth in range(SHARED, DEPTH + 1):
        starts = np.flatnonzero(shared < depth)
        sizes = np.diff(np.append(starts, n))
        fits = sizes <= most
        new = fits & (sizes > 1) & left[starts]
        regions.append(np.column_stack((starts[new], starts[new] + sizes[new])))
        left &= ~np.repeat(fits, sizes)
        if depth == SHARED:
            crowded = left.copy()
    for start, size in zip(starts[~fits].tolist(), sizes[~fits].tolist()):
        at = np.arange(start, start + size, most)
        regions.append(np.column_stack((np.maximum(at - 1, start), np.minimum(at + most, start + size))))
    return *np.concatenate(regions).T, crowded


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that part no rows of equal (tree, first); the last table is one such run."""
    held, last = [], None
    for batch in batches:
        if len(batch):
            tree, first = (batch.column(c).to_numpy() for c in ("tree", "first"))
            before = np.flatnonzero((tree != tree[-1]) | (first != first[-1]))
            start = int(before[-1]) + 1 if len(before) else 0
            if held and (start or last != (tree[-1], first[-1])):
                yield pa.Table.from_batches([*held, batch.slice(0, start)])
                held = []
            elif start:
                yield pa.Table.from_batches([batch.slice(0, start)])
            held.append(batch.slice(start))
            last = tree[-1], first[-1]
    if held:
        yield pa.Table.from_batches(held)


def regions(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(region, id): the members of every region of the forest with company, at the depth that suits it.

    Also the ids in regions that were too large at the first depth, or None if there are none.

    Tasks get stretches of the sorted orders. What a stretch's edge may have cut is put together again.
    Regions with the same members in several trees have the same number and count once.
    """
    places = classes.select("id", F.xxhash64("id").alias("mark"), F.posexplode(F.arrays_zip("first", "rest")).alias("tree", "place"))
    order = ["tree", "first", "rest", F.xxhash64("mark", "tree")]
    places = places.select("id", "mark", "tree", "place.*").repartitionByRange(*order).sortWithinPartitions(*order)
    fields = [T.StructField("region", T.LongType()), T.StructField("kind", T.StringType()), classes.schema["id"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: str, region: np.ndarray, ids: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
            kinds = pa.repeat(pa.scalar(kind), len(region))
            yield from pa.table([pa.array(region.view(np.int64)), kinds, ids], [f.name for f in fields]).combine_chunks().to_batches(1 << 16)

        edge = None
        for table in whole_runs(batches):
            tree, first, rest, mark = (table.column(c).to_numpy() for c in ("tree", "first", "rest", "mark"))
            ids, shared = table.column("id"), common_prefixes(tree, first, rest)
            starts, ends, crowded = cut(shared, REGION_ROWS)
            sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(mark.view(np.uint64))))
            sizes = ends - starts
            members = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            yield from rows("region", np.repeat(sums[ends] - sums[starts], sizes), ids.take(pa.array(members)))
            yield from rows("crowded", np.zeros(crowded.sum(), np.int64), ids.filter(pa.array(crowded)))
            run_of = mix(first.view(np.uint64) ^ mix(tree.astype(np.uint64) + ODD))
            if edge is None:
                n = int(np.argmax(run_of != run_of[0])) or len(run_of)
                yield from rows("edge", run_of[:n], ids.slice(0, n))
                edge = run_of[0]
        if edge is not None and run_of[0] != edge:
            yield from rows("edge", run_of, ids)

    found = save_scratch(places.mapInArrow(run, T.StructType(fields)), "regions")
    edges = with_group_values(found.where("kind = 'edge'"), "region", F.col("id"), n=(F.count("*"), F.sum))
    edges = save_scratch(edges.where("n > 1"), "edges")
    members = found.where("kind = 'region'").union(edges.where(F.col("n") <= REGION_ROWS).drop("n"))
    crowded = found.where("kind = 'crowded'").union(edges.where(F.col("n") > REGION_ROWS).drop("n")).select("id")
    return members.select("region", "id").distinct(), None if crowded.isEmpty() else crowded.distinct()


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one connected with it by pairs of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, 0 if 100 * both >= percent * (sizes.sum() - both) else 1])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        both += has @ has.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def confirmed(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each region; ``members``: (region, id, text)."""
    members = members.repartition("region").sortWithinPartitions("region", "id")
    kind = members.schema["id"].dataType
    fields = [T.StructField("a", kind), T.StructField("b", kind)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, region, ids, sets = Powers(), None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                first = link(sets, percent)
                moved = np.flatnonzero(first != np.arange(len(first)))
                if len(moved):
                    pairs = [pa.array([ids[i] for i in rows], from_type) for rows in (moved, first[moved])]
                    yield pa.RecordBatch.from_arrays(pairs, ["a", "b"])

        for batch in batches:
            from_type = batch.schema.field("id").type
            data, offsets = column_bytes(batch.column(2))
            region_of, id_of = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in blocks(offsets):
                found, edges = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers, size)
                for r in range(b - a):
                    if region_of[a + r] != region:
                        yield from links()
                        region, ids, sets = region_of[a + r], [], []
                    ids.append(id_of[a + r])
                    sets.append(found[edges[r] : edges[r + 1]].copy())
        yield from links()

    return members.mapInArrow(run, T.StructType(fields))


def frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """In how many of ``texts`` (id, text, ...) the shingles of each hash beginning occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, n = Powers(), np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in blocks(offsets):
                sets, _ = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers, size)
                n += np.bincount((sets >> np.uint64(64 - COUNTED_BITS)).astype(np.int64), minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["start", "n"])

    counted = texts.mapInArrow(run, "start long, n long").groupBy("start").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(1 << COUNTED_BITS, np.int64)
    n[counted.column("start").to_numpy()] = counted.column("n").to_numpy()
    return n


def rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component, shingle, n, reach): the rarest shingles of ``texts`` (id, text, component), enough to meet every similar text.

    ``n`` is the size of the set. Let two similar sets share this shingle and none that is rarer: then
    neither is larger than the ``reach`` of the other, as too few shingles are left to share.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequencies(texts, size))
    kind = texts.schema["id"].dataType
    fields = [T.StructField("id", kind), T.StructField("component", kind), *(T.StructField(c, T.LongType()) for c in ("shingle", "n", "reach"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in blocks(offsets):
                sets, edges = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers, size)
                row, n = np.repeat(np.arange(b - a), np.diff(edges)), np.repeat(np.diff(edges), np.diff(edges))
                often = known.value[sets >> np.uint64(64 - COUNTED_BITS)]
                order = np.lexsort((sets, often, row))
                reach = (100 * n - (100 + percent) * (np.arange(len(sets)) - edges[row])) // percent
                keep = (100 * reach >= percent * n) & (often[order] > 1)
                at = pa.array(row[keep] + a)
                columns = [batch.column(0).take(at), batch.column(2).take(at), *map(pa.array, (sets[order][keep].view(np.int64), n[keep], reach[keep]))]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return texts.mapInArrow(run, T.StructType(fields))


def parted(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar ``texts`` (id, text, component) of different components, so that none is missed."""
    rare = save_scratch(rare_shingles(texts, size, percent), "rare")
    shares = rare.groupBy("shingle", "component").agg(F.count("*").alias("rows"), F.max(F.col("reach") - F.col("n")).alias("room"))
    met = shares.groupBy("shingle").agg(F.max_by("component", "rows").alias("largest"), F.count("*").alias("components"), F.max("room").alias("room"))
    # The smaller set of a similar pair reaches at least its own size.
    rare = save_scratch(rare.join(met.where("components > 1 and room >= 0").select("shingle", "largest"), "shingle"), "rare")
    # One document of each pair is outside the largest component.
    one, other = rare.where("component != largest").alias("one"), rare.alias("other")
    similar = "one.shingle = other.shingle and one.component != other.component and one.n <= other.reach and other.n <= one.reach"
    pairs = save_scratch(one.join(other, F.expr(similar)).select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct(), "pairs")
    # Each document outside is compared with its candidates in parts of a region's size.
    pairs = with_group_values(pairs, "a", F.col("b"), n=(F.count("*"), F.sum))
    pairs = pairs.select("a", "b", F.xxhash64("a", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / REGION_ROWS))).alias("region"))
    members = pairs.select("region", F.explode(F.array("a", "b")).alias("id")).distinct()
    return confirmed(members.join(texts, "id").select("region", "id", "text"), size, percent)


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: (key, n_shingles, component_id, kept), one row for each of ``docs``.

    Two documents are linked if their sets of ``shingle``-word shingles overlap in at least
    ``percent`` of their union. ``component_id`` is the smallest key that a document reaches over
    links, itself included; only that one is ``kept``. Words are runs without white space, in lower
    case. A document of fewer words is one shingle; NULL texts and those without words are linked with
    nothing. Rows that repeat a key are one document and share its group. Rows without a key are linked
    with nothing either: their ``component_id`` is NULL, and they are kept.
    """
    texts = docs.select(F.col(key).alias("id"), "text")
    rows = save_scratch(sketch(texts, shingle), "sketches")
    classes = with_group_values(rows.where("same is not null and id is not null").select("id", "same"), "same", F.col("id"), first=(F.min("id"), F.min))
    copies = save_scratch(classes.where("id != first").select("id", "first").distinct(), "copies")
    searched = rows.where("same is not null and id is not null").join(copies, "id", "left_anti")
    members, crowded = regions(searched)
    links = confirmed(members.join(texts, "id").select("region", "id", "text"), shingle, percent)
    groups = save_scratch(connected_components(links.union(copies.select("id", "first"))), "groups")
    if crowded:
        again = texts.join(crowded, "id").join(groups, "id", "left").select("id", "text", F.coalesce("component", "id").alias("component"))
        missed = save_scratch(parted(again, shingle, percent), "missed")
        if not missed.isEmpty():
            groups = save_scratch(connected_components(groups.select("id", "component").union(missed)), "groups")
    component = F.coalesce("component", "id")
    return rows.join(groups, "id", "left").select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
