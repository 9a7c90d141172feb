"""Allow and block rules for web addresses, looked up in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """Rules (verdict, host, path), found by walking a host from its last label, then the path.

    A rule fits its host and all subdomains when the path starts with the
    rule's path. The longest fitting rule wins; of two that are the same, the
    one that blocks.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *whole, start = path.split("/")[1:] or [None]
            node = node.setdefault("/", {})
            for segment in whole:
                node = node.setdefault("/" + segment, {})
            old = node.get(start)
            if old is None or verdict == "block":
                node[start] = (len(host) + len(path), host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """(rule, verdict) of the rule that decides, or two nulls."""
        best = (0, None, None)
        node = self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = max(best, self._path(node["/"], path), key=lambda x: x[0])
        return best[1:]

    @staticmethod
    def _path(node: dict, path: str) -> tuple:
        best = node.get(None, (0, None, None))
        for segment in path.split("/")[1:]:
            for end in range(len(segment) + 1):
                found = node.get(segment[:end])
                if found and found[0] > best[0]:
                    best = found
            node = node.get("/" + segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages(url)``, replacing columns of those names.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path is what follows it up to ``?``,
    ``#`` or the end. Both are empty for a null url or one without ``://``.
    ``rule`` is the deciding rule's host and path, or null where none fits,
    and then the verdict is ``otherwise``. The rules are a Python list of the
    caller's, so their trie fits in every task.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(*x) for x in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    url = F.coalesce("url", F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (
        pages.select(*kept, F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"),
                     F.regexp_extract(url, parts, 2).alias("path"))
        .withColumn("_found", decide("host", "path"))
        .select(*kept, "host", "path", F.col("_found.rule").alias("rule"),
                F.coalesce("_found.verdict", F.lit(otherwise)).alias("verdict"))
    )
