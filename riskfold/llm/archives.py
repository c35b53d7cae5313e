"""WARC archives compressed with a Zstandard dictionary of their own.

Every archive begins with a skippable frame that holds a dictionary built from the archive's own
records; each record is then compressed as one frame, so it can be read alone. Payloads stored
before are not repeated: a revisit record refers to the response that holds them.
"""

from __future__ import annotations

import hashlib
import io
import struct
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.tables import join_spread, read_files, table, write_frames

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id long, target_uri string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _urn(record_id) -> str:
    return f"<urn:record:{record_id}>" if pd.notna(record_id) else "<urn:record:unknown>"


def _from_urn(value: str | None) -> int | None:
    name = (value or "").strip("<>").rpartition(":")[2]
    return int(name) if name.lstrip("-").isdigit() else None


def warc_record(record_id, uri: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` is set."""
    revisit = pd.notna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(record_id)}", f"WARC-Date: {date}"]
    if uri:
        head.append(f"WARC-Target-URI: {''.join(uri.splitlines())}")
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; raw content where they are too few to train on."""
    samples = [r[:8192] for r in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _archive(records):
    """The frames of one archive: the dictionary, then every record. Holds the sample and one chunk."""
    sample, size, compressor = [], 0, None
    chunk, held = [], 0

    def started() -> bytes:
        nonlocal compressor
        words = build_dictionary(sample)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
        return struct.pack("<II", DICTIONARY_FRAME, len(words)) + words

    for record in records:
        if compressor is None:
            sample.append(record)
            size += len(record)
            if size < SAMPLE_BYTES:
                continue
            yield started()
            fresh, sample = sample, []
        else:
            fresh = [record]
        for r in fresh:
            chunk.append(compressor.compress(r))
            held += len(chunk[-1])
        if held >= CHUNK_BYTES:
            yield b"".join(chunk)
            chunk, held = [], 0
    if compressor is None and sample:
        yield started()
        chunk = [compressor.compress(r) for r in sample]
    if chunk:
        yield b"".join(chunk)


def write_archives(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> str:
    """Archive ``pages`` (record_id, target_uri, payload as text); returns the folder.

    Of the records with equal payloads of at least ``min_revisit_bytes``, those with the smallest
    record_id are responses and the others revisit it. A null payload is stored empty. Records
    without an id are stored as responses and are never referred to.
    """
    payload = F.encode(F.coalesce("payload", F.lit("")), "UTF-8")
    rows = pages.select(F.col("record_id").cast("long"), "target_uri", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("record_id").isNotNull())
    first = large.groupBy("digest").agg(F.min("record_id").alias("first"), F.max("record_id").alias("last")).where("first < last").select("digest", "first")
    refers_to = F.when(F.col("first") < F.col("record_id"), F.col("first"))
    linked = join_spread(rows, first, "digest", F.col("record_id")).select("record_id", "target_uri", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        records = (
            warc_record(*row, date)
            for batch in batches
            for row in zip(batch["record_id"], batch["target_uri"], batch["payload"], batch["digest"], batch["refers_to"])
        )
        for frame in _archive(records):
            yield pd.DataFrame({"value": [frame]})

    # Ids travel as text: a null must not turn its column into floating point.
    typed = linked.withColumns({c: F.col(c).cast("string") for c in ("record_id", "refers_to")})
    return write_frames(typed.mapInPandas(run, "value binary"), "archives")


def read_records(content: bytes):
    """(header fields, HTTP head, payload) of every record of an archive."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    words = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(io.BytesIO(content), read_across_frames=True), CHUNK_BYTES)
    while plain.readline():
        fields = {}
        while line := plain.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        http, _, payload = plain.read(int(fields["content-length"])).partition(b"\r\n\r\n")
        plain.read(4)
        yield fields, http, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ids, type, and length and digest of the full payload (of the original for revisits)."""

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, http, payload in read_records(content) if len(content) else ():
                    revisit = fields["warc-type"] == "revisit"
                    size = int(http.rpartition(b":")[2]) if revisit else len(payload)
                    digest = fields["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((_from_urn(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], _from_urn(fields.get("warc-refers-to")), size, digest))
                columns = [c.split()[0] for c in RECORDS.split(", ")]
                yield pd.DataFrame(rows, columns=columns).astype({"record_id": "Int64", "refers_to": "Int64"})

    return read_files(spark, path).mapInPandas(run, RECORDS)


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages table as archives and describe every page from the archives."""
    pages = table(spark, root, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    records = read_archives(spark, write_archives(pages))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
