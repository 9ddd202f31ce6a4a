"""From raw documents to packed training sequences, in stages that each write a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.llm import bpe
from termvault.llm.language import identify_languages
from termvault.llm.near_duplicates import group_near_duplicates
from termvault.llm.packing import pack_documents
from termvault.llm.passages import remove_copied_passages
from termvault.llm.quality import judge_quality
from termvault.session import materialize


def chosen(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``verdicts`` keep, by doc_id."""
    kept = verdicts.where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def unnamed(docs: DataFrame) -> DataFrame:
    """Documents without doc_id. No verdict can be traced to one, so they stay."""
    return docs.where("doc_id is null")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the labelled languages; fill in missing language labels."""
    known = identify_languages(docs, docs).where("not rejected")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return chosen(docs, judge_quality(docs, labels)).unionByName(unnamed(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows."""
    kept = chosen(docs, group_near_duplicates(docs, percent=80))
    return kept.dropDuplicates(["doc_id"]).unionByName(unnamed(docs))


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of a document that an earlier one has, too."""
    return remove_copied_passages(docs).where(F.length(F.trim("text")) > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("copied passages", cut_copied_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to the written result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
