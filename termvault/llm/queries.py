"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.llm import alignment, bpe, packing, unigram
from termvault.llm.alignment import align_tokenizers
from termvault.llm.language import identify_languages
from termvault.llm.licenses import scan_licenses
from termvault.llm.near_duplicates import group_near_duplicates
from termvault.llm.passages import find_shared_passages
from termvault.llm.phrases import mine_collocations
from termvault.llm.quality import judge_quality
from termvault.llm.urls import filter_urls
from termvault.llm.warc import archive_pages


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from the language models' training, to measure them on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, predicted from its text by models of two thirds of them."""
    documents = table(spark, folder, "documents").withColumn("held_out", held_out())
    labelled = documents.where("not held_out")
    return identify_languages(documents.select("doc_id", "held_out", "text"), labelled).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return group_near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs learned from labels."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives and read back."""
    return archive_pages(table(spark, folder, "pages"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in more than one document."""
    return find_shared_passages(table(spark, folder, "documents")).drop("copies")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return unigram.count_tokens(table(spark, folder, "documents"), unigram.default_model())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to BPE ids and decoded again."""
    return bpe.encode_documents(table(spark, folder, "documents"), bpe.default_vocabulary())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), bpe.default_vocabulary())


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each web page is allowed."""
    return filter_urls(table(spark, folder, "pages"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_collocations(table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links of their tokens are."""
    return align_tokenizers(table(spark, folder, "documents"), *alignment.default_files())
