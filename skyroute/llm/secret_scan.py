"""Find and mask credentials in whole texts.

Three patterns are strong enough alone: assignments to password-like names, access key identifiers
and long hexadecimal strings. Other parts of a credential say little by themselves: a long mixed
token, or an address of a service. They are linked by an interval join: parts whose positions fall
within ``scope`` characters of each other belong together, and a weak part is reported only where
its complement stands in the same scope. A token and the address of its service complete each other;
the path of an address is no token beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in reporting order. A match counts only if its value is long enough.
BASE = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", re.A, 0, 20),
    "hex": (r"[0-9a-f]{24,}", re.A, 0, 24),
}
#: Weak parts: a key-like token of 32 or more mixed characters, and a service address.
WEAK = {
    "mixed": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}",
    "endpoint": r"\b(?:https?|s3|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]+",
}
KINDS = [*BASE, *WEAK]

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def near(a: np.ndarray, b: np.ndarray, scope: int) -> np.ndarray:
    """Which intervals of ``a`` lie within ``scope`` characters of an interval of ``b`` (both sorted by start)."""
    if not len(a) or not len(b):
        return np.zeros(len(a), bool)
    furthest = np.maximum.accumulate(b[:, 1])
    before = np.searchsorted(b[:, 0], a[:, 1] + scope, side="right")
    return (before > 0) & (furthest[np.maximum(before, 1) - 1] + scope >= a[:, 0])


def beside(text: str, mixed: np.ndarray, endpoint: np.ndarray) -> np.ndarray:
    """The tokens outside all addresses, and those that an address holds as a password or as the value of a parameter."""
    inside = near(mixed, endpoint, -1)
    own = [not i or text[s - 1 : s] == "=" or text[e : e + 1] == "@" for i, (s, e) in zip(inside.tolist(), mixed.tolist())]
    return mixed[np.array(own, bool)]


def find_spans(text: str, base: list[re.Pattern], weak: list[re.Pattern], scope: int) -> list[tuple[int, int, str]]:
    """(start, position of the kind, end) of every credential part to report, in order."""
    found = []
    for n, (pattern, (_, _, group, least)) in enumerate(zip(base, BASE.values())):
        found += [(m.start(), n, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    mixed, endpoint = (np.array([m.span() for m in p.finditer(text)], np.int64).reshape(-1, 2) for p in weak)
    if len(mixed) or len(endpoint):
        strong, ids = (np.array([(s, e) for s, n, e in sorted(found) if n in kinds], np.int64).reshape(-1, 2) for kinds in ((0, 1, 2), (1,)))
        tokens = beside(text, mixed, endpoint)
        for n, spans, other in ((3, mixed, ids), (3, tokens, endpoint), (4, endpoint, strong), (4, endpoint, tokens)):
            found += [(int(s), n, int(e)) for s, e in spans[near(spans, other, scope)]]
        found = list(set(found))
    return sorted(found)


def find_credentials(docs: DataFrame, *, key: str = "doc_id", scope: int = 200, mask: str | None = None, carry: bool = False) -> DataFrame:
    """Credential spans of every document: (key, spans[, masked]).

    ``spans`` holds (kind, start, end) by start, then kind; positions count code points and the end
    is exclusive. Matches of one kind never overlap. NULL and empty texts have none. With ``mask``,
    column ``masked`` is the text with every reported stretch replaced by it (NULL stays NULL). With
    ``carry``, the first column is the whole document as ``row`` instead of the key.
    """
    row = F.struct(*docs.columns).alias("row") if carry else F.col(key)
    fields = [T.StructField("row", docs.schema) if carry else docs.schema[key], T.StructField("spans", SPANS)] + [T.StructField("masked", T.StringType())] * (mask is not None)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = [re.compile(p, flags) for p, flags, _, _ in BASE.values()]
        weak = [re.compile(p) for p in WEAK.values()]
        for batch in batches:
            spans, masked = [], []
            for text in batch.column(1):
                text = text.as_py()
                found = find_spans(text or "", base, weak, scope)
                spans.append([{"kind": KINDS[n], "start": s, "end": e} for s, n, e in found])
                if mask is not None:
                    out, at = [], 0
                    for s, _, e in found:
                        if e > at:
                            out += [text[at:s], mask] if s >= at else []
                            at = e
                    masked.append(text if not found else "".join([*out, text[at:]]))
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(spans, kind)] + [pa.array(masked, pa.string())] * (mask is not None)
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(row, "text").mapInArrow(scan, T.StructType(fields))
