"""Secrets in texts: passwords and keys by their form, and other random strings by tests of randomness.

A word of letters and digits that is long enough is tested against what a
random string of its encoding would look like: whether it uses all characters
alike (chi-squared), changes between the alphabet's halves as often as chance
would (runs), and has characters that do not depend on the one before (serial
correlation). The three results make one p-value: the share of random strings
that look less random. Among all words of about the same length, those with a
small p-value are cleared as ordinary, by the Benjamini-Hochberg rule: of the
words cleared, at most a fixed share are random strings. The others are
reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavshift.llm.text import chunks

KINDS = ("assign", "access", "hex", "random")
CLEARED_WRONGLY = 0.05  # of the words cleared as ordinary, at most this share may be random strings
BINS = 64  # p-values are told apart to a factor of 2 ** (1 / 4), down to 2 ** -16

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORD = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ANY = r"(?i:passw|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"
_ALPHABETS = [  # of hexadecimal, base 32 and base 64 text; the last with both of its forms
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
]


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(word: str) -> float:
    """The share of random strings of the word's length and encoding that look less random than it, 0 to 1."""
    word = word.replace("-", "+").replace("_", "/")
    alphabet = next(a for a in _ALPHABETS if set(word) <= set(a))
    n, k = len(word), len(alphabet)
    at = np.array([alphabet.index(c) for c in word])
    freedom = k - 1
    spread = float(((np.bincount(at, minlength=k) - n / k) ** 2).sum() * k / n)
    uniform = ((spread / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom))
    high = at >= k / 2
    ups = int(high.sum())
    both = 2 * ups * (n - ups)
    changes = int((high[1:] != high[:-1]).sum()) + 1
    variance = both * (both - n) / (n * n * (n - 1))
    runs = (changes - 1 - both / n) / math.sqrt(variance) if variance > 0 else math.inf
    centred = at - at.mean()
    square = float((centred**2).sum())
    serial = (float((centred[1:] * centred[:-1]).sum()) / square + 1 / n) * math.sqrt(n) if square else math.inf
    parts = [math.erfc(uniform / math.sqrt(2)) / 2, _two_sided(runs), _two_sided(serial)]
    x = -sum(math.log(max(p, 1e-300)) for p in parts)
    return math.exp(-x) * (1 + x + x * x / 2)


def _spans(text: str) -> list[dict]:
    found = [("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    known = sorted(found, key=lambda s: s[1])
    for m in _WORD.finditer(text):
        word = m[0]
        if any(c.isdigit() for c in word) and any(c.isalpha() for c in word) and not any(
                a < m.end() and m.start() < b for _, a, b, _ in known):
            found.append(("random", *m.span(), randomness(word)))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "p"), s)) for s in found]


_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))


def propose_secrets(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``secrets``: everything that may be one, as (kind, start, end, p).

    Places count code points from 0, the end is exclusive. p is set for words
    of kind ``random``, which ``clear_ordinary`` decides about. A null or empty
    text has none. All of a text is searched; a column named secrets is replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "secrets")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                likely = pc.fill_null(pc.match_substring_regex(part["text"], _ANY), False).to_pylist()
                found = [_spans(t.as_py()) if hit else [] for t, hit in zip(part["text"], likely)]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found, _TYPE)], [*kept, "secrets"])

    empty = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, p: double>>)")
    return docs.select(*kept, "text").mapInArrow(search, docs.select(*kept, empty.alias("secrets")).schema)


def clear_ordinary(found: DataFrame, share: float = CLEARED_WRONGLY) -> DataFrame:
    """Take the words that are not random out of ``secrets``.

    Every word of the table counts: for each length class (four to a doubling)
    the words are counted by p-value, and the limit is the largest p at which
    random strings would make up no more than ``share`` of the words below it.
    """
    size = "cast(floor(4 * log2(s.end - s.start)) as int)"
    level = f"cast(least(floor(-4 * log2(greatest(s.p, 1e-300))), {BINS}) as int)"
    words = found.select(F.explode(F.expr(f"transform(filter(secrets, s -> s.p is not null), s -> struct({size} as size, {level} as level))")).alias("w"))
    counts = words.groupBy("w.size", "w.level").agg(F.count(F.lit(1)).alias("n"))
    of_size = Window.partitionBy("size")
    limits = (
        counts.withColumn("below", F.sum("n").over(of_size.orderBy(F.desc("level"))))
        .withColumn("all", F.sum("n").over(of_size))
        .where(F.pow(F.lit(2.0), -F.col("level") / 4) * F.col("all") <= share * F.col("below"))
        .groupBy("size").agg(F.min("level").alias("level")).collect()
    )
    cleared = " or ".join(f"({size} = {r['size']} and {level} >= {r['level']})" for r in limits) or "false"
    return found.withColumn("secrets", F.expr(f"filter(secrets, s -> s.p is null or not ({cleared}))"))
