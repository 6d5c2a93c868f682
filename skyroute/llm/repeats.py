"""Remove passages that an earlier document already has, exact to the byte.

A byte goes if it lies in any string of ``REPEAT`` bytes that also starts in a document with a smaller
key. Comparing every string of a corpus with every other is out of reach, so strings are grouped by
the smallest hash among their ``GRAM``-byte parts. Equal strings have equal parts and always meet;
neighbouring strings mostly share that part and travel as one stretch of text.

1. Every document announces the group of each of its stretches; groups with one document end there.
2. The stretches of the other groups are sent with their text, each distinct text once per task.
3. Each group sorts its texts as suffixes: a merge sort in which two suffixes are compared by binary
   search for their common extension on prefix hashes, and equal ones are verified byte by byte.
   Stretches that occur whole in a smaller document are covered; the rest is compared string by string.
4. The covered places return by parts of the documents, where overlapping ones are joined.

Copies are reduced where they are read, so a passage found in much of the corpus reaches its group
once per task, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import ODD, Powers, blocks, column_bytes, prefix_hashes, span_hashes

REPEAT = 50
GRAM = 20
#: Bytes of text whose stretches are announced and sent to one bucket, and strings sorted at a time.
ANNOUNCED_BYTES = 64 << 20
SENT_BYTES = 8 << 20
SORTED = 1 << 19
#: Covered places return by parts of the documents: at least so many, each of at most so many bytes of text.
DOCUMENT_PARTS = 256
PART_BYTES = 256 << 20
#: Bytes of a group's hash that are announced; groups that only look alike part again at step 3.
HASH_BYTES = 5


def spread(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def gram_hashes(prefix: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of the ``GRAM`` bytes that start at each byte."""
    hashes = (prefix[GRAM:] - prefix[:-GRAM]) * powers.down[: len(prefix) - GRAM]
    hashes ^= hashes >> np.uint64(32)
    hashes *= ODD
    return hashes ^ (hashes >> np.uint64(29))


def stretches(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """(group, row, start in the row, number of strings) of the stretches of each row."""
    strings = np.maximum(0, np.diff(offsets) - REPEAT + 1)
    if not strings.any():
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    least = gram_hashes(prefix_hashes(data, powers), powers)
    width, full = 1, REPEAT - GRAM + 1
    while width < full:
        step = min(width, full - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    row = np.repeat(np.arange(len(strings)), strings)
    start = spread(strings)
    least = least[start + offsets[row]]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return least[first], row[first], start[first], np.diff(np.append(first, len(least)))


class Suffixes:
    """Byte ranges of one text, compared by their hashes."""

    def __init__(self, text: np.ndarray, start: np.ndarray, length: np.ndarray, powers: Powers, prefix: np.ndarray | None = None) -> None:
        self.text, self.start, self.length, self.powers = text, start, length, powers
        self.prefix = prefix_hashes(text, powers) if prefix is None else prefix

    def agree(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the first ``n`` bytes of the ranges ``a`` and ``b`` have equal hashes."""
        a, b = self.start[a], self.start[b]
        return span_hashes(self.prefix, a, a + n, self.powers) == span_hashes(self.prefix, b, b + n, self.powers)

    def before(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether range ``a`` sorts before ``b``, and whether they are equal."""
        low = np.zeros(len(a), np.int64)
        shorter = np.minimum(self.length[a], self.length[b])
        differ = np.flatnonzero(~self.agree(a, b, shorter))
        x, y, high = a[differ], b[differ], shorter[differ] - 1
        common = low[differ]
        while (common < high).any():
            middle = (common + high + 1) // 2
            same = self.agree(x, y, middle)
            common, high = np.where(same, middle, common), np.where(same, high, middle - 1)
        less = self.length[a] < self.length[b]
        less[differ] = self.text[self.start[x] + common] < self.text[self.start[y] + common]
        equal = self.length[a] == self.length[b]
        equal[differ] = False
        return less, equal

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Order of the ranges by content within each ``group`` (ascending numbers)."""
        order = np.arange(len(group))
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, side="right") - first
        width = 1
        while len(size) and width < size.max():
            slot = np.flatnonzero(size > width)
            base, place, limit = first[slot], slot - first[slot], size[slot]
            part = place // width
            low = np.minimum((part ^ 1) * width, limit)
            beyond, start = np.minimum(low + width, limit), low
            own, after = order[slot], part % 2 == 1
            low = low.copy()
            while (open_ := low < beyond).any():
                at = np.flatnonzero(open_)
                middle = (low[at] + beyond[at]) // 2
                less, equal = self.before(order[base[at] + middle], own[at])
                go = less | (equal & after[at])
                low[at], beyond[at] = np.where(go, middle + 1, low[at]), np.where(go, beyond[at], middle)
            moved = order.copy()
            moved[base + part // 2 * 2 * width + place % width + low - start] = own
            order, width = moved, width * 2
        return order

    def classes(self, group: np.ndarray) -> np.ndarray:
        """A number for each range, the same for those of one group with the same bytes."""
        hashes = span_hashes(self.prefix, self.start, self.start + self.length, self.powers)
        _, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
        rows = np.flatnonzero(count[number] > 1)  # the others have no equal
        out = np.arange(len(hashes))
        if len(rows):
            part = Suffixes(self.text, self.start[rows], self.length[rows], self.powers, self.prefix)
            order = part.sort(group[rows])
            same = part.follows_equal(order, group[rows])
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            out[rows[order]] = rows[order[first]]
        return out

    def follows_equal(self, order: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Whether each range in ``order`` has the same group and bytes as the one before it."""
        a, b = order[:-1], order[1:]
        at = np.flatnonzero((group[a] == group[b]) & (self.length[a] == self.length[b]))
        at = at[self.agree(a[at], b[at], self.length[a[at]])]
        same = np.zeros(len(order), bool)
        same[at + 1] = True
        total = np.cumsum(self.length[a[at]])
        for pick in np.split(at, np.searchsorted(total, np.arange(SORTED, total[-1], SORTED))) if len(at) else ():
            n = self.length[a[pick]]
            inside = spread(n)
            wrong = self.text[np.repeat(self.start[a[pick]], n) + inside] != self.text[np.repeat(self.start[b[pick]], n) + inside]
            same[pick[np.repeat(np.arange(len(pick)), n)[wrong]] + 1] = False
        return same


def smallest(classes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The smallest of ``keys`` within the class of each row; a class is named by one of its rows."""
    least = np.full(len(classes), np.iinfo(np.int64).max)
    np.minimum.at(least, classes, keys)
    return least[classes]


def groups_at_a_time(group: np.ndarray, weight: np.ndarray) -> Iterator[slice]:
    """Slices of whole groups whose weights add up to about SORTED."""
    total, start = np.cumsum(weight), 0
    while start < len(group):
        end = np.searchsorted(total, (total[start - 1] if start else 0) + SORTED)
        end = int(np.searchsorted(group, group[min(end, len(group) - 1)], side="right"))
        yield slice(start, end)
        start = end


def cut(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ranges of ``text``, joined."""
    return text[np.repeat(start, length) + spread(length)]


def per_document(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(key, packed values of each column) of each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [c[order].astype("<u4") for c in columns]
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else []
    for a, b in zip(edges, edges[1:]):
        yield int(keys[a]), *(c[a:b].tobytes() for c in columns)


ANNOUNCED = pa.schema([("bucket", pa.int32()), ("groups", pa.binary()), ("keys", pa.binary()), ("starts", pa.binary())])
SHARED = pa.schema([("id", pa.int64()), ("starts", pa.binary())])
SENT = pa.schema([("bucket", pa.int32()), ("groups", pa.binary()), ("keys", pa.binary()), ("starts", pa.binary()), ("counts", pa.binary()), ("text", pa.binary())])
COVERED = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("places", pa.binary())])
RANGES = pa.schema([("id", pa.int64()), ("starts", pa.binary()), ("ends", pa.binary())])


def batch_stretches(batch: pa.RecordBatch, powers: Powers) -> tuple[np.ndarray, ...]:
    """Stretches of the documents (id, text, ...) of a batch: (group, row, start, count)."""
    data, offsets = column_bytes(batch.column(1))
    found = [(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))]
    for a, b in blocks(offsets):
        group, row, start, count = stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers)
        found.append((group, row + a, start, count))
    return tuple(map(np.concatenate, zip(*found)))


def announce(buckets: int) -> Callable:
    """Task: the groups of all stretches. Where a batch has a group more than once, it names no document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            group, row, start, _ = batch_stretches(batch, powers)
            bucket = (group % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            used, edges = np.unique(bucket[order], return_index=True)
            rows = [
                {"bucket": n, "groups": (group[at] >> np.uint64(16)).astype("<u8").view("u1").reshape(-1, 8)[:, :HASH_BYTES].tobytes(), "keys": keys[row[at]].tobytes(), "starts": start[at].astype("<u4").tobytes()}
                for n, at in zip(used.tolist(), np.split(order, edges[1:]))
            ]
            yield pa.RecordBatch.from_pylist(rows, ANNOUNCED)

    return run


def unpack(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def company(table: pa.Table) -> pa.Table:
    """The stretches of one bucket whose group has several documents, by document."""
    short = unpack(table, "groups", "u1").reshape(-1, HASH_BYTES)
    group = np.zeros((len(short), 8), np.uint8)
    group[:, :HASH_BYTES] = short
    group, keys, starts = group.view("<u8").reshape(-1), unpack(table, "keys", "<i8"), unpack(table, "starts", "<u4")
    order = np.argsort(group, kind="stable")
    group, ids = group[order], keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(group)), bool), group[1:] != group[:-1])))
    size = np.diff(np.append(first, len(group)))
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first) if len(first) else np.zeros(0, bool)
    shared = order[np.repeat(several, size)]
    return pa.Table.from_pylist([dict(zip(SHARED.names, r)) for r in per_document(keys[shared], starts[shared])], SHARED)


def send(buckets: int) -> Callable:
    """Task: shared stretches with their text, each text once for the smallest document of the batch.

    The same stretches of the batch's other documents are covered; they go out without text and group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, offsets = column_bytes(batch.column(1))
            group, row, start, count = batch_stretches(batch, powers)
            wanted = [np.frombuffer(b"".join(x), "<u4").astype(np.int64) for x in batch.column(2).to_pylist()]
            wanted = np.concatenate([w + (r << 32) for r, w in enumerate(wanted)]) if wanted else np.zeros(0, np.int64)
            keep = np.flatnonzero(np.isin(start + (row << 32), wanted))
            keep = keep[np.argsort(group[keep], kind="stable")]
            group, row, start, count = group[keep], row[keep], start[keep], count[keep]
            rows = []
            for part in groups_at_a_time(group, count + REPEAT):
                length = count[part] + REPEAT - 1
                text = cut(data, offsets[row[part]] + start[part], length)
                _, number = np.unique(group[part], return_inverse=True)
                own = keys[row[part]]
                at = np.cumsum(length) - length
                same = Suffixes(text, at, length, powers.to(len(text) + 1)).classes(number)
                covered = smallest(same, own) < own
                if covered.any():
                    rows.append({
                        "bucket": -1 - int(own[0]) % buckets, "keys": own[covered].tobytes(),
                        "starts": start[part][covered].astype("<u4").tobytes(), "counts": count[part][covered].astype("<u4").tobytes(),
                    })
                bucket = np.where(covered, -1, (group[part] % np.uint64(buckets)).astype(np.int64))
                for n in np.unique(bucket[~covered]).tolist():
                    pick = np.flatnonzero(bucket == n)
                    rows.append({
                        "bucket": n, "groups": group[part][pick].tobytes(), "keys": own[pick].tobytes(), "starts": start[part][pick].astype("<u4").tobytes(),
                        "counts": count[part][pick].astype("<u4").tobytes(), "text": pa.compress(cut(text, at[pick], length[pick]).tobytes(), "zstd", asbytes=True),
                    })
            yield pa.RecordBatch.from_pylist(rows, SENT)

    return run


PLACE = np.dtype([("key", "<i8"), ("start", "<u4"), ("count", "<u4")])


def packed(parts: int, keys: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.Table:
    """Covered places as one row for each of the ``parts`` into which documents are dealt."""
    part = (keys.astype(np.uint64) * ODD >> np.uint64(32)) % np.uint64(parts)
    order = np.lexsort((start, keys, part))
    places = np.empty(len(keys), PLACE)
    places["key"], places["start"], places["count"] = keys[order], start[order], count[order]
    used, first = np.unique(part[order], return_index=True)
    rows = [{"part": int(n), "n": len(x), "places": pa.compress(x.tobytes(), "zstd", asbytes=True)} for n, x in zip(used, np.split(places, first[1:]))]
    return pa.Table.from_pylist(rows, COVERED)


def merge(table: pa.Table) -> pa.Table:
    """The covered byte ranges of each document of one part, overlapping ones joined."""
    rows = zip(table.column("places").to_pylist(), table.column("n").to_pylist())
    places = np.concatenate([np.frombuffer(pa.decompress(x, n * PLACE.itemsize, "zstd", asbytes=True), PLACE) for x, n in rows])
    places = places[np.lexsort((places["start"], places["key"]))]
    keys, start = places["key"], places["start"].astype(np.int64)
    end = start + places["count"] + REPEAT - 1
    other = np.concatenate(([True], keys[1:] != keys[:-1]))
    # Numbered documents keep the furthest end so far from reaching into the next document.
    document = np.cumsum(other) << 33
    reached = np.maximum.accumulate(document + end)
    first = np.flatnonzero(np.concatenate(([True], (document + start)[1:] > reached[:-1])))
    last = np.append(first[1:], len(keys)) - 1
    return pa.Table.from_pylist([dict(zip(RANGES.names, r)) for r in per_document(keys[first], start[first], (reached - document)[last])], RANGES)


def resolve(table: pa.Table, parts: int) -> pa.Table:
    """The strings of one bucket that a smaller document has, ``packed`` by document."""
    keys, start, count = unpack(table, "keys", "<i8"), unpack(table, "starts", "<u4").astype(np.int64), unpack(table, "counts", "<u4").astype(np.int64)
    if table.column("bucket")[0].as_py() < 0:
        return packed(parts, keys, start, count)
    group, powers = unpack(table, "groups", "<u8"), Powers()
    sizes = [int((np.frombuffer(c, "<u4").astype(np.int64) + REPEAT - 1).sum()) for c in table.column("counts").to_pylist()]
    data = np.frombuffer(b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(table.column("text").to_pylist(), sizes)), "u1")
    at = np.cumsum(count + REPEAT - 1) - (count + REPEAT - 1)
    order = np.argsort(group, kind="stable")
    found = []
    for part in groups_at_a_time(group[order], count[order] + REPEAT):
        rows = order[part]
        _, number = np.unique(group[rows], return_inverse=True)
        length = count[rows] + REPEAT - 1
        text = cut(data, at[rows], length)
        begin = np.cumsum(length) - length
        whole_texts = Suffixes(text, begin, length, powers.to(len(text) + 1))
        same = whole_texts.classes(number)
        whole = smallest(same, keys[rows]) < keys[rows]
        found.append((keys[rows][whole], start[rows][whole], count[rows][whole]))
        rest = np.flatnonzero(~whole)
        rest = rest[np.isin(number[rest], np.flatnonzero(np.bincount(number[rest]) > 1))]
        string = np.repeat(rest, count[rows][rest])
        offset = spread(count[rows][rest])
        # Equal strings have the part that makes their group at the same place.
        part_at = np.flatnonzero(gram_hashes(whole_texts.prefix, powers) == np.repeat(group[rows], length)[: len(text) - GRAM + 1])
        place = part_at[np.searchsorted(part_at, begin[string] + offset)] - begin[string] - offset
        by = np.argsort(number[string] * REPEAT + place, kind="stable")
        equal = np.zeros(len(string), np.int64)
        alike = Suffixes(text, (begin[string] + offset)[by], np.full(len(string), REPEAT), powers, whole_texts.prefix)
        equal[by] = alike.classes((number[string] * REPEAT + place)[by])
        own = keys[rows][string]
        hit = np.flatnonzero(smallest(equal, own) < own)
        string, offset = string[hit], offset[hit]
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(string) != 0) | (np.diff(offset) != 1)
        first = np.flatnonzero(new)
        found.append((keys[rows][string[first]], start[rows][string[first]] + offset[first], np.diff(np.append(first, len(hit)))))
    return packed(parts, *map(np.concatenate, zip(*found)))


def remove_repeats(docs: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Every document without the passages of smaller ones: (key, n_bytes, n_removed, n_spans, kept_sha256, kept).

    ``kept`` holds the UTF-8 bytes that remain, joined; ``n_spans`` counts the longest removed runs.
    Strings are judged on the texts as given, and only other documents with a smaller key count. NULL
    texts are empty. Keys are integers; rows that repeat a key must have the same text, and each gets the
    same result. Rows without a key keep all their text and remove none elsewhere.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.where("id is not null")  # said here, both joins below share one exchange of the texts
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).collect()[0]["n"]
    announced_to, sent_to = (max(8, -(-size // n)) for n in (ANNOUNCED_BYTES, SENT_BYTES))
    sql = lambda schema: ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'int' if f.type == pa.int32() else 'long'}" for f in schema)
    announced = texts.mapInArrow(announce(announced_to), sql(ANNOUNCED))
    shared = announced.groupBy("bucket").applyInArrow(company, sql(SHARED)).groupBy("id").agg(F.collect_list("starts").alias("starts"))
    sent = texts.join(shared, "id").select("id", "text", "starts").mapInArrow(send(sent_to), sql(SENT))
    parts = max(DOCUMENT_PARTS, -(-size // PART_BYTES))
    covered = sent.groupBy("bucket").applyInArrow(lambda table: resolve(table, parts), sql(COVERED))
    covered = covered.groupBy("part").applyInArrow(merge, sql(RANGES))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            rows = []
            for id_, a, b, starts, ends in zip(batch.column(0).to_pylist(), offsets, offsets[1:], batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                text = data[a:b]
                removed = np.zeros(len(text) + 1, np.int64)
                if starts:
                    removed[np.frombuffer(starts, "<u4")] += 1
                    removed[np.frombuffer(ends, "<u4")] -= 1
                gone = np.cumsum(removed)[:-1] > 0
                kept = text[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append({key: id_, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, result)

    result = pa.schema([(key, pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
    marked = texts.join(covered, "id", "left").select("id", "text", "starts", "ends")
    lone = docs.where(F.col(key).isNull()).select(F.col(key).cast("long"), F.coalesce("text", F.lit("")), *(F.lit(None).cast(marked.schema[c].dataType) for c in ("starts", "ends")))
    marked = marked.union(lone)
    return marked.mapInArrow(finish, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
