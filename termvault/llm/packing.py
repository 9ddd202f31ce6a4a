"""Packing of tokenized documents into training sequences of near-equal length."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termvault.llm.balance import pack
from termvault.llm.byte_pairs import fast_encoder

PIECE_SCHEMA = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PACKED_SCHEMA = f"doc_id bigint, {PIECE_SCHEMA}, sequence_id bigint, offset bigint"
WINDOWS_PER_BATCH = 1 << 32  # sequence numbers that each batch of documents has for itself


def cut_points(tokens: int, capacity: int, leftover_piece: int) -> list[int]:
    """Where a document's pieces start: whole sequences first, then smaller pieces."""
    whole = tokens - tokens % capacity
    return [*range(0, whole, capacity), *range(whole, tokens, leftover_piece)]


def tokenize_pieces(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int, leftover_piece: int
) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut it into pieces."""

    @F.pandas_udf(f"array<struct<{PIECE_SCHEMA}>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode = fast_encoder(vocabulary).encode
        found = []
        for text in texts:
            ids = encode(text or "").tobytes() + end_id.to_bytes(4, "little")
            tokens = len(ids) // 4
            starts = cut_points(tokens, capacity, leftover_piece)
            found.append(
                [
                    {"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b]), "doc_tokens": tokens}
                    for a, b in zip(starts, [*starts[1:], tokens], strict=True)
                ]
            )
        return pd.Series(found)

    return documents.select("doc_id", F.inline(cut("text")))


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    capacity: int = 2048,
    leftover_piece: int = 512,
    batch_documents: int = 4000,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens with little padding.

    Each document's ids, closed by ``end_id``, fill whole sequences first; the rest is cut into
    pieces of ``leftover_piece`` tokens (smaller pieces give less padding and more cuts). These
    are dealt into sequences of near-equal length by multiway differencing, in batches of about
    ``batch_documents`` documents chosen by a hash of doc_id, so that batches stay small however
    many documents there are.

    Returns per piece: doc_id, start (ids of its document before it), length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset, which is
    gapless from 0 within a sequence. A null text counts as empty and gives the end id alone.
    Repeated rows are packed once each, and so are rows without doc_id; an empty table gives no
    rows.
    """
    batches = documents.count() // batch_documents + 1

    def deal(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=False)
        length = pieces["length"].to_numpy()
        whole = int((length == capacity).sum())
        window = np.concatenate([np.arange(whole), whole + pack(length[whole:], capacity)])
        pieces["sequence_id"] = key[0] * WINDOWS_PER_BATCH + window.astype("int64")
        pieces = pieces.sort_values(["sequence_id", "doc_id", "start"])
        before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces.assign(offset=before).drop(columns="batch")

    pieces = tokenize_pieces(documents, vocabulary, end_id, capacity, leftover_piece)
    # Pieces without doc_id have batches of their own, since pandas turns ids beside nulls to floats.
    known = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    unknown = F.pmod(F.xxhash64("start", "ids_crc32"), F.lit(batches)) + batches
    return (
        pieces.withColumn("batch", F.when(F.col("doc_id").isNull(), unknown).otherwise(known))
        .groupBy("batch")
        .applyInPandas(deal, PACKED_SCHEMA)
    )
