"""From raw documents to a training mix: the stages a corpus goes through, in order.

Each stage takes (spark, docs, folder), works on all that the one before it
kept, and returns a table that is written and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavshift.llm.decontaminate import Q, find_leaks
from eavshift.llm.language import UNKNOWN, identify_language, learn_languages
from eavshift.llm.mixing import mix_sources
from eavshift.llm.ngram_join import similar_groups
from eavshift.llm.personal_data import mask_personal_data
from eavshift.workspace import cleared, written


def keep_written_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and name the leading language of those that have no ``lang``.

    Texts in several languages stay, and so do all texts with letters if no
    document has a ``lang`` to learn from.
    """
    found = identify_language(docs.where(F.col("text").rlike(r"\pL")), learn_languages(docs))
    predicted = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of equal or similar texts: the one with the smallest doc_id, if any has one.

    Rows are told apart by doc_id and text together, so different texts under
    one doc_id are judged each on its own, and so are rows without doc_id.
    """
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row.alias("row")).alias("doc_id"), "text")
    with cleared(spark):
        copies = written(
            similar_groups(keyed).where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("row")).distinct(),
            "near-duplicates", result=True)
    docs = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    repeated = docs.groupBy("row").count().where("count > 1").select("row")
    rest = docs.join(copies, "row", "left_anti")
    return (
        rest.join(repeated, "row", "left_anti")
        .unionByName(rest.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
        .select("doc.*")
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least Q characters; a shorter one, such as a number, proves no leak."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.length("text") >= Q)
    leaks = find_leaks(docs, items)
    return leaks.where(F.size("leaks") == 0).select(*docs.columns)


def mask_personal_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the words taken of each."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("language", keep_written_language),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_personal_spans),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *before, (last, finish) = STAGES
    with cleared(spark):
        for name, stage in before:
            with cleared(spark):
                docs = written(stage(spark, docs, folder), f"corpus-{name}", result=True)
        return written(finish(spark, docs, folder), f"corpus-{last}", result=True)
