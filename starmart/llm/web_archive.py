"""Web archives compressed record by record with a shared dictionary.

Pages are written as WARC records, each in a Zstandard frame of its own,
so any record can be read without those before it.  As single pages
compress poorly, a dictionary is built from a sample of the records and
opens every file in a leading skippable frame.  Records with equal
payloads are stored once: the others revisit it.

The files are written and read by Spark's text source with an empty
skippable frame as line separator.  It is part of the format, so the files are plain
``.warc.zst`` data, yet Spark commits them safely, reads them in splits, and
needs no other access to the file system.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bounded_sample, named, read_table
from starmart.session import scratch_path

# Magic number 0x184D2A50 and a length of zero, both little-endian: a frame that decoders skip.
SEPARATOR = b"P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = b"]*M\x18"
# The dictionary is built from so many records, those with the smallest hashes.
SAMPLE_RECORDS = 500
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 110_000
LEVEL = 3
UNNUMBERED = "urn:x-unnumbered-page:"
WRITTEN_AT = "2000-01-01T00:00:00Z"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(text: str | None) -> str:
    return "".join(" " if c in "\r\n" else c for c in text or "about:blank")


def _record_id(key: int | None, url: str | None, payload: bytes) -> str:
    """The page's id, or for a page without one a digest of its address and payload."""
    if key is not None:
        return f"<urn:x-page:{key}>"
    return f"<{UNNUMBERED}{hashlib.sha256(repr(url).encode() + payload).hexdigest()}>"


def build_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record of the response ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(key, url, payload)}",
        f"WARC-Date: {WRITTEN_AT}", f"WARC-Target-URI: {_header_value(url)}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:x-page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; raises ValueError if a stored payload doesn't match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    key = lambda value: int(value.rpartition(":")[2].rstrip(">")) if value and UNNUMBERED not in value else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == "response"
    if stored and (_digest(payload) != digest or len(payload) != length):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": key(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": length, "payload_digest": digest, "refers_to": key(fields.get("WARC-Refers-To")),
        "payload": payload if stored else None,
    }


def compress(record: bytes, dictionary: zstandard.ZstdCompressionDict | None) -> bytes:
    """The record as one frame that doesn't contain the separator."""
    for level in (LEVEL, *range(1, 20)):
        frame = zstandard.ZstdCompressor(level=level, dict_data=dictionary).compress(record)
        if SEPARATOR not in frame:
            return frame
    raise ValueError("every level's frame contains the separator")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from ``SAMPLE_RECORDS`` pages; empty if there is too little to learn from."""
    rows = pages.select("page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"))
    rows = bounded_sample(rows, F.coalesce("page_id", F.xxhash64("url")), SAMPLE_RECORDS).collect()
    samples = [build_record(r["page_id"], r["url"], bytes(r["payload"]), None) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", body: str = "html", least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to archive files in the new folder ``path``.

    The payload is the body in UTF-8 (null: empty).  Of rows with equal
    payloads of at least ``least_bytes`` bytes the one with the smallest
    id holds the payload and the others revisit it.  Ids are whole numbers.  A row
    without one is archived under a digest of its url and payload; it revisits a row with
    an id, or holds its payload itself if no such row has an equal one.  A null url is written as ``about:blank``.
    Other columns are ignored; an empty table gives a folder without records.
    """
    pages_with_payload = pages.select(
        named(page_id).cast("long").alias("page_id"), named(url).cast("string").alias("url"),
        F.coalesce(named(body), F.lit("")).cast("binary").alias("payload"),
    )
    digest = [F.sha1("payload").alias("digest"), F.octet_length("payload").alias("length")]
    rows = pages_with_payload
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy(*digest).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    shared = first.where("n > 1").drop("n")
    rows = rows.select("*", *digest).join(shared, ["digest", "length"], "left").drop("digest", "length")
    rows = rows.withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))
    dictionary = train_dictionary(pages_with_payload)

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared_words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        opening = DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        yield pd.DataFrame({"frame": [opening]})
        for batch in batches:
            ids, firsts = ([None if pd.isna(x) else int(x) for x in batch[c]] for c in ("page_id", "refers_to"))
            columns = zip(ids, batch["url"], batch["payload"], firsts, strict=True)
            yield pd.DataFrame({"frame": [compress(build_record(k, u, bytes(p), r), shared_words) for k, u, p, r in columns]})

    # As text, since pandas rounds large whole numbers in a column with nulls.
    texts = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    out = rows.select("url", "payload", *texts).mapInPandas(frames, "frame binary")
    out.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR.decode("latin-1")).option("maxRecordsPerFile", 0).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive folder: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    Payloads are checked against their digests.  The dictionary comes from the folder's first
    file, as all files of a folder open with the same one.
    """
    frames = spark.read.option("lineSep", SEPARATOR.decode("latin-1")).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_opening = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    opening = frames.where(is_opening).first()
    dictionary = bytes(opening["frame"])[8:] if opening else b""
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared_words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        expand = zstandard.ZstdDecompressor(dict_data=shared_words).decompress
        for batch in batches:
            rows = [parse_record(expand(bytes(f))) for f in batch["frame"]]
            if rows:
                yield pd.DataFrame(rows).assign(**{c: pd.array([r[c] for r in rows], dtype="Int64") for c in ("page_id", "refers_to")})

    return frames.where(~is_opening).mapInPandas(records, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and list the records read back from there."""
    path = scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
