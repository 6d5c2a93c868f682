"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents become token pieces of at most ``size`` tokens. Pieces are dealt into groups of bounded
size by a hash, and each group is packed by minimum bin slack: for every sequence, a subset-sum
over the lengths still available (one bit per reachable total) finds the fullest combination, which
is then taken out. Equal sequences are found once and repeated while their lengths last, so the work
of a group follows the number of distinct lengths, not of documents. Only the last sequences of a
group can stay unfilled.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import save_scratch

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


def encoder(ranks: bytes):
    """The byte-level tokenizer of a ``.tiktoken`` rank file."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=END_OF_TEXT)


def text_encoder(ranks: bytes, definition: bytes) -> Callable[[str], list[int]]:
    """Token ids of a text, from the two files of one vocabulary.

    The fast tokenizer gives up on very long runs of white space; such texts go to the slower one.
    """
    fast, slow = encoder(ranks), None

    def encode(text: str) -> list[int]:
        nonlocal slow
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if slow is None:
                from tokenizers import Tokenizer

                slow = Tokenizer.from_buffer(definition)
            return slow.encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    size: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Token pieces of every document: (key, piece, start, length, ids_crc32[, ids]).

    A document is the token ids of its whole text and then ``end_id``. Only documents longer than
    ``size`` are cut: all pieces but the first are full. NULL and empty texts give ``end_id`` alone.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers. The vocabulary is
    ``byte_bpe_50k`` in ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR).
    """
    files = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    vocabulary = docs.sparkSession.sparkContext.broadcast(files)
    fields = [
        docs.schema[key],
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ] + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(*vocabulary.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                rows, pieces = [], []
                for row, text in enumerate(part.column(1)):
                    ids = np.array([*encode(text.as_py() or ""), end_id], "<i4")
                    first = len(ids) % size or size
                    edges = [0, *range(first, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                    for n, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((row, n, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                        pieces.append(ids[a:b])
                at, n, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [part.column(0).take(pa.array(at)), pa.array(n.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
                if with_ids:
                    offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(pieces)))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(key, "text").mapInArrow(cut, T.StructType(fields))


def fullest(capacity: int, counts: dict[int, int]) -> Counter:
    """Lengths whose total comes closest to ``capacity`` from below, each used at most as often as counted.

    ``counts`` is walked in its order, so give long lengths first: they are the hardest to place.
    """
    reach, steps, within = 1, [], (1 << (capacity + 1)) - 1
    for length, count in counts.items():
        for _ in range(min(count, capacity // length)):
            wider = (reach | reach << length) & within
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> capacity:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            used[length] += 1
            total -= length
    return used


def sequence_patterns(lengths: np.ndarray, size: int) -> Iterator[tuple[int, Counter]]:
    """How often to repeat which combination of lengths, until all ``lengths`` are used."""
    values, counts = np.unique(lengths, return_counts=True)
    left = dict(zip(values[::-1].tolist(), counts[::-1].tolist()))
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        pattern = fullest(size - longest, left)
        left[longest] += 1
        pattern[longest] += 1
        times = min(left[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        yield times, pattern


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset there of each length."""
    order = np.argsort(lengths, kind="stable")
    values, first = np.unique(lengths[order], return_index=True)
    following = dict(zip(values.tolist(), first.tolist()))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for times, pattern in sequence_patterns(lengths, size):
        filled = 0
        for length, n in pattern.items():
            rows = order[following[length] : following[length] + n * times]
            following[length] += n * times
            nth = np.arange(n * times)
            sequence[rows] = made + nth // n
            offset[rows] = filled + nth % n * length
            filled += n * length
        made += times
    return sequence, offset


def pack(pieces: DataFrame, *, size: int = 2048, group_rows: int = 30_000) -> DataFrame:
    """``pieces`` with the sequence and the offset where each one goes: adds (sequence_id, offset).

    ``pieces`` needs ``length`` (1 to ``size``); other columns are kept. Sequences hold at most
    ``size`` tokens without gaps. Repeated rows are packed as often as they come. ``group_rows``
    bounds what one task packs at a time.
    """
    pieces = save_scratch(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_rows))
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64(*[c for c, t in pieces.dtypes if not t.startswith(("array", "map"))]), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        table = table.drop_columns("_group")
        sequence, offset = place(table.column("length").to_numpy(), size)
        return table.append_column("sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(offset))

    return rows.groupBy("_group").applyInArrow(fill, schema)
