"""Bottom-k fingerprints of documents: the k smallest hashes of their distinct word shingles.

Two fingerprints estimate how alike their documents are, how much of one lies
in the other, and how many distinct shingles they have. The fingerprint of
several parts together is the merge of theirs. Everything here is a column
expression of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 64
SHINGLE_WORDS = 5
_BLANK = r" \t\n\x0B\f\r"


def smallest(hashes: Column, k: int = K) -> Column:
    """The k smallest distinct hashes of an array, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact for fewer than k."""
    share = (F.element_at(a, k).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; two empty ones are alike."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; an empty set is contained in any."""
    own = distinct_shingles(a, k)
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / own))


def as_text(a: Column) -> Column:
    """The fingerprint as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def add_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", k: int = K,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``out``, the fingerprint of the lower-cased ``text``, replacing a column of that name.

    A shingle is ``words`` consecutive words; a text of fewer words is one
    shingle. A null or blank text has an empty fingerprint. Equal texts have
    equal fingerprints. Rows and all other columns are kept.
    """
    blank = F.expr(f"'{_BLANK}'")
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), blank)
    split = F.when(trimmed != "", F.split(trimmed, r"[ \t\n\x0B\f\r]+"))
    parts = ", ".join(f"get(_words, i + {j})" for j in range(words))
    hashes = F.expr(f"transform(sequence(0, greatest(size(_words) - {words}, 0)), i -> xxhash64({parts}))")
    kept = [c for c in docs.columns if c != out]
    return (
        docs.withColumn("_words", split)
        .withColumn(out, F.when(F.col("_words").isNull(), F.expr("cast(array() as array<bigint>)")).otherwise(smallest(hashes, k)))
        .select(*kept, out)
    )
