"""Near-duplicate documents by HyperMinHash sketches and exact shingle overlap."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.llm import shingles
from termvault.llm.components import connected_components, links_within_groups
from termvault.session import Scratch, by_shuffle, materialize

SKETCH_SCHEMA = "n_shingles bigint, set_hash binary, registers binary"
STANDARD_ERRORS = 6  # that an estimate may fall below the wanted similarity and still be checked


def least_estimate(percent: int) -> float:
    """The lowest estimate with which a pair may still reach the wanted similarity."""
    share = percent / 100
    return share - STANDARD_ERRORS * (share * (1 - share) / shingles.REGISTERS) ** 0.5


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Shingle count, hash of the whole shingle set and registers of every whole text."""

    @F.pandas_udf(SKETCH_SCHEMA)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles.shingle_set(text)
            whole = xxhash.xxh3_128_digest(found.tobytes())
            rows.append((len(found), whole, shingles.registers(found).tobytes()))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "registers"])

    return documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def band_members(classes: DataFrame) -> DataFrame:
    """A row (group, id, size) for each class of documents and each of its bands of registers."""

    @F.pandas_udf("array<bigint>")
    def keys(registers: pd.Series) -> pd.Series:
        bands = (shingles.band_keys(np.frombuffer(r, np.uint16)) for r in registers)
        return pd.Series([key + band for band, key in bands])

    return classes.select(
        F.explode(keys("registers")).alias("group"),
        F.col("first_id").alias("id"),
        F.lit(2 * shingles.REGISTERS).alias("size"),
    )


def likely_links(members: DataFrame, registers: DataFrame, percent: int) -> DataFrame:
    """Links between members of a group whose registers suggest enough similarity."""
    least = least_estimate(percent)

    def prepare(data: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(data), np.uint16).reshape(len(data), -1)

    def related(data: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
        return shingles.estimates(data[i], data[others]) >= least

    return links_within_groups(members, registers, prepare, related)


class ShingleSets:
    """The shingle sets and registers of some texts in UTF-8."""

    def __init__(self, texts: list[bytes]):
        self.sets = [shingles.shingle_set(text.decode()) for text in texts]
        self.registers = np.array([shingles.registers(s) for s in self.sets])

    def __len__(self) -> int:
        return len(self.sets)


def exact_links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between members of a group whose full shingle sets overlap enough."""
    least = least_estimate(percent)

    def related(data: ShingleSets, i: int, others: np.ndarray) -> np.ndarray:
        likely = shingles.estimates(data.registers[i], data.registers[others]) >= least
        for k in np.flatnonzero(likely):
            likely[k] = shingles.overlap_reaches(data.sets[i], data.sets[others[k]], percent)
        return likely

    return links_within_groups(members, texts, ShingleSets, related)


def group_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by ``percent`` of their union.

    Documents with equal sets form one class, and only the class's smallest doc_id goes on.
    Classes that share a band of HyperMinHash registers are compared by estimate; those that
    chains of likely pairs connect are compared again on their full sets. Groups of any size are
    compared in blocks on many tasks, and only links that connect something new are kept, never
    all pairs.

    Returns per row: doc_id, n_shingles, component_id (smallest doc_id reachable over links,
    itself included) and kept (doc_id = component_id). Words are split at ASCII white space, with
    A-Z lower-cased; fewer than five words are one shingle. A text without words, or null, has no
    shingle and stays alone. A row without doc_id is linked with nothing, has no component_id and
    is kept. Repeated rows give repeated results; other columns are ignored.
    """
    spark = documents.sparkSession
    with Scratch(spark, "near-duplicates") as scratch:
        sketches = scratch.table(sketch_documents(documents))
        classes = scratch.table(
            sketches.where("n_shingles > 0 and doc_id is not null")
            .groupBy("set_hash")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.any_value("registers").alias("registers"),
                (8 * F.any_value("n_shingles")).alias("size"),
            )
        )
        registers = classes.select(F.col("first_id").alias("id"), F.col("registers").alias("data"))
        likely = connected_components(likely_links(band_members(classes), registers, percent), scratch)
        sizes = classes.select(F.col("first_id").alias("id"), "size")
        members = likely.join(by_shuffle(sizes), "id").select(F.col("component").alias("group"), "id", "size")
        texts = (
            documents.select(F.col("doc_id").alias("id"), F.encode("text", "UTF-8").alias("data"))
            .join(by_shuffle(likely.select("id")), "id", "left_semi")
            .dropDuplicates(["id"])
        )
        components = connected_components(exact_links(members, texts, percent), scratch)
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")
        )
        return materialize(
            sketches.select("doc_id", "n_shingles", "set_hash")
            .join(by_shuffle(classes.select("set_hash", "first_id")), "set_hash", "left")
            .join(by_shuffle(components.withColumnRenamed("id", "first_id")), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )
