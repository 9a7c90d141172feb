"""Runnable corpus jobs: functions (spark, folder) over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.llm.backoff import score_texts
from eavshift.llm.decontaminate import find_leaks
from eavshift.llm.language import identify_language, learn_languages
from eavshift.llm.mixing import mix_sources
from eavshift.llm.ngram_join import similar_groups
from eavshift.llm.personal_data import BASE_KINDS, find_personal_data
from eavshift.llm.quality import fit_quality, measure, score_quality
from eavshift.llm.repeats import remove_repeats
from eavshift.llm.secret_scan import KINDS, clear_ordinary, propose_secrets
from eavshift.workspace import written
from eavshift.llm.url_rules import judge_urls

URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"
GOOD = 0.7


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from the labels of three quarters of the documents; the rest is held out."""
    docs = written(measure(_table(spark, folder, "documents").select("doc_id", "text")), "quality-statistics")
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(f"not {HELD_OUT}")
    return score_quality(docs, fit_quality(docs.join(labels, "doc_id"))).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place and the number of edits."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(docs, _table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; the rest is held out."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.where(f"not {HELD_OUT}").select("text", "lang"))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document is predicted by the word pairs of all others."""
    return score_texts(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts per kind, all spans, and a digest of the basic kinds' spans."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    text = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    basic = f"filter(spans, s -> s.kind in {BASE_KINDS})"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(text.format(basic)), 256).alias("base_sha256"),
        F.expr(text.format("spans")).alias("spans"),
        F.expr("transform(spans, s -> s.score)").alias("scores"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under a Jaccard similarity of 85% between sets of four-word n-grams."""
    return similar_groups(_table(spark, folder, "documents"), size=4, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts per fixed form, all spans, and a digest of the fixed forms' spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = clear_ordinary(written(propose_secrets(docs), "secrets"))
    text = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(text.format("filter(secrets, s -> s.p is null)")), 256).alias("base_sha256"),
        F.expr(text.format("secrets")).alias("spans"),
    )
