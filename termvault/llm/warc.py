"""WARC archives of web pages: written, normalized to a gzip member per record, read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termvault.session import materialize, scratch_folder

END = "\r\n"
RECORD_END = END + END
PAGE_URI = "urn:page:"  # record ids are this and the page's id
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "file string, offset bigint, length bigint"
READ_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint"
)


def base32(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: four letters for every five hexadecimal digits."""
    digits = [
        F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)
    ]
    return F.translate(
        F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add payload, digest and refers_to: the smallest page_id with an equal payload.

    refers_to is null for that page itself and for payloads below ``least_bytes``.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = materialize(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    )
    first = (
        digests.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where("refers_to < last")
        .drop("last")
    )
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")
    return pages.select("page_id", "url", payload.alias("payload")).join(
        revisits.distinct(), "page_id", "left"
    )


def warc_records(pages: DataFrame, date: str) -> DataFrame:
    """The WARC record of each page as text, without the empty lines that end it."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    def page(name: str) -> Column:
        known = F.coalesce(F.col(name).cast("string"), F.lit(""))
        return F.concat(F.lit(f"<{PAGE_URI}"), known, F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload").cast("string")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
        line("Content-Length", size),
        F.lit(END),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]+", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.sha1("payload")))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(IDENTICAL)), line("WARC-Refers-To", page("refers_to")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
    )
    return pages.select(record.alias("value"))


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write each partition's records as one WARC file, compressed as a whole."""
    warc_records(pages, date).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, content block and full bytes of each record in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        named = (h.decode().rstrip(END).partition(": ") for h in head[1:])
        headers = {name.lower(): value for name, _, value in named}
        block = stream.read(int(headers["content-length"]))
        yield headers, block, b"".join([*head, END.encode(), block])


def normalize_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite WARC files that are one gzip stream so that each record is a member of its own.

    Each file is inflated once, record by record, so memory holds one record at a time. Returns
    the offset index (file, offset, length), written beside the new files. A task that runs
    twice writes a new file each time, and the index names the one that counts.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches):
        for batch in batches:
            for path in batch["path"]:
                system, name = open_filesystem(path)
                out_system, out_folder = open_filesystem(target)
                out_name = f"{target}/{uuid.uuid4().hex}.warc.gz"
                out_path = f"{out_folder}/{out_name.rpartition('/')[2]}"
                rows, at = [], 0
                out_system.create_dir(out_folder)
                with (
                    system.open_input_stream(name, compression=None) as raw,
                    gzip.GzipFile(fileobj=raw) as records,
                    out_system.open_output_stream(out_path, compression=None) as out,
                ):
                    for _, _, record in read_records(records):
                        member = gzip.compress(record + RECORD_END.encode(), mtime=0)
                        out.write(member)
                        rows.append((out_name, at, len(member)))
                        at += len(member)
                yield pd.DataFrame(rows, columns=["file", "offset", "length"])

    paths = files.count()
    index = files.repartition(max(1, paths), "path").mapInPandas(rewrite, INDEX_SCHEMA)
    index.write.parquet(f"{target}-index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that an offset index names, each by itself, and check their digests."""

    def page_of(uri: str) -> int | None:
        page = uri.strip("<>").removeprefix(PAGE_URI)
        return int(page) if page else None

    def read(batches):
        for batch in batches:
            rows = []
            for path, records in batch.groupby("file"):
                system, name = open_filesystem(path)
                with system.open_input_file(name) as file:
                    for offset, length in zip(records["offset"], records["length"], strict=True):
                        rows.append(parse(file.read_at(length, offset)))
            names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
            yield pd.DataFrame(rows, columns=names, dtype=object).astype(
                {"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"}
            )

    def parse(member: bytes) -> tuple:
        headers, block, _ = next(read_records(io.BytesIO(zlib.decompress(member, 31))))
        http, _, payload = block.partition(RECORD_END.encode())
        size = int(http.lower().rpartition(b"content-length: ")[2].split(b"\r")[0])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        refers_to = None
        if headers["warc-type"] == "revisit":
            refers_to = page_of(headers["warc-refers-to"])
        elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        return page_of(headers["warc-record-id"]), size, digest, headers["warc-type"], refers_to

    return index.mapInPandas(read, READ_SCHEMA)


def archive_pages(
    pages: DataFrame, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z"
) -> DataFrame:
    """Archive web pages as WARC records and return what the archives hold.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the smallest page_id
    is stored in full and the others as revisits of it. The archives go to a new folder below the
    shared checkpoint folder and stay there: files compressed as a whole, then normalized ones
    with a gzip member per record and an offset index.

    Returns per page: page_id, payload_bytes, payload_digest (SHA-1 in base 32), record_type and
    refers_to (null for responses). Null html counts as empty; a null url as about:blank.
    A page without page_id is stored in full. Repeated rows give repeated records; an empty table
    gives no rows.
    """
    spark = pages.sparkSession
    folder = scratch_folder(spark, "archives")
    write_archives(find_revisits(pages, least_bytes), f"{folder}/whole", date)
    return read_archives(normalize_archives(spark, f"{folder}/whole", f"{folder}/records"))
