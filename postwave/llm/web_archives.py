"""Convert legacy ARC archives to WARC, write WARC files and read them back.

An ARC file opens with a version block that names the header fields of its records; a record
is one header line and as many bytes as the line declares.  The converter gives each record
the identifier, timestamp, type and digests that WARC asks for.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields by version, for archives whose version block is missing.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum",
        "Location", "Offset", "Filename", "Archive-length"],
}
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
READ_BYTES = 1 << 20


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, without the version block.

    The address may hold spaces, so a header line is split from its end.  Reading stops at
    the first line that is no header, such as the rest of a broken file.
    """
    at, fields = 0, None
    while at < len(archive):
        end = archive.find(b"\n", at)
        if end < 0:
            return
        # An empty address leaves the line with a space at its start.
        line = archive[at:end].rstrip(b"\r\n")
        if not line.strip():
            at = end + 1
            continue
        size = line.rpartition(b" ")[2]
        if not size.isdigit():
            return
        body = archive[end + 1:end + 1 + int(size)]
        at = end + 1 + int(size)
        if line.startswith(b"filedesc:"):
            told = body.split(b"\n")
            if len(told) > 1 and told[1].strip():
                fields = told[1].decode("ascii", "replace").split()
            continue
        values = line.decode("utf-8", "replace")
        if fields is None:
            fields = ARC_FIELDS[2 if re.search(r" \d{14} \S+ \d{3} (\S+ ){4}\d+$", values) else 1]
        yield dict(zip(fields, values.rsplit(" ", len(fields) - 1))), body


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a record's content and the payload after it."""
    if content.startswith(b"HTTP/"):
        head, gap, payload = content.partition(b"\r\n\r\n")
        if gap:
            return head, payload
    return b"", content


def read_arc(archives: DataFrame, record_key: str) -> DataFrame:
    """One row per ARC record: ``record_key``, ``record_no`` in its archive, ``url``, ``date``
    (WARC form), ``http`` header and ``payload``.

    ``archives`` has the long column ``record_key`` and ``archive``, whole ARC files as binary.
    A null or empty archive has no records; a missing or odd date becomes 1970.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, archives = batch.column(record_key), batch.column("archive")
            rows, held = [], 0
            for key, archive in zip(keys, archives):
                for no, (fields, content) in enumerate(arc_records(archive.as_py() or b"")):
                    head, payload = http_parts(content)
                    d = fields.get("Archive-date", "")
                    d = d if re.fullmatch(r"\d{14}", d) else "19700101000000"
                    rows.append((key.as_py(), no, fields.get("URL", ""),
                                 f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z",
                                 head, payload))
                    held += len(payload)
                    if held > 8 * READ_BYTES:
                        yield _batch(rows, record_key)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, record_key)

    return archives.select(record_key, "archive").mapInArrow(
        run, f"`{record_key}` bigint, record_no int, url string, date string, http binary, "
             "payload binary")


def _batch(rows: list[tuple], record_key: str) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
        [record_key, "record_no", "url", "date", "http", "payload"])


def record_id(key: str, number: str):
    """A UUID of version 8 that holds a record's key and its number in its archive."""
    k = f"lower(lpad(hex({key}), 16, '0'))"
    n = f"lower(lpad(hex({number}), 8, '0'))"
    return F.expr(f"concat('<urn:uuid:', substr({k}, 1, 8), '-', substr({k}, 9, 4), '-8', "
                  f"substr({k}, 13, 3), '-8', substr({k}, 16, 1), '00-0000', {n}, '>')")


def key_of_record_id(identifier: str):
    """The key that ``record_id`` put into an identifier."""
    plain = f"replace({identifier}, '-', '')"
    digits = f"concat(substr({plain}, 11, 12), substr({plain}, 24, 3), substr({plain}, 28, 1))"
    return F.expr(f"cast(conv({digits}, 16, -10) as bigint)")


def convert_to_warc(archives: DataFrame, record_key: str, folder: str,
                    least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write the records of ARC archives as compressed WARC files into a new ``folder``.

    Of records with equal payloads of at least ``least_bytes`` the one of the smallest key is
    a response; the others are revisits that refer to it and hold no payload.  All smaller
    records are responses.  Spark ends each record with the two line ends that WARC asks for.
    """
    records = read_arc(archives, record_key).withColumns({
        "digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    first = F.struct(record_key, "record_no")
    copied = (records.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
              .agg(F.min(first).alias("original"), F.count("*").alias("n")).where("n > 1")
              .select("_digest", "original"))
    told = records.join(copied, (F.col("digest") == F.col("_digest"))
                        & (F.col("size") >= least_bytes), "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != first)
    http = F.when(F.octet_length("http") > 0, F.col("http").cast("string")).otherwise(
        F.lit("HTTP/1.1 200 OK"))
    http = F.concat(F.regexp_replace(http, r"(?i)\r\nContent-Length:[^\r]*", ""),
                    F.lit("\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat("_http", F.when(~revisit, F.col("payload").cast("string")).otherwise(""))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(record_key, "record_no")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "),
                                 record_id(f"original.{record_key}", "original.record_no"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                              "identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("_block")))
    (told.withColumn("_http", http).withColumn("_block", block)
     .select(F.concat(header, F.lit("\r\n\r\n"), "_block").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_records(compressed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of a compressed WARC file.

    The file is unpacked bit by bit and records are cut by their declared lengths.
    """
    held, rest = bytearray(), compressed
    unpack = zlib.decompressobj(31)

    def more() -> bool:
        nonlocal rest, unpack
        while rest:
            data = unpack.decompress(rest, READ_BYTES)
            rest = unpack.unconsumed_tail or unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)
            if data:
                held.extend(data)
                return True
        data = unpack.decompress(b"", READ_BYTES)
        held.extend(data)
        return bool(data)

    at = 0
    while True:
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not more():
                return
        lines = held[at:end].decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        stop = end + 4 + int(fields["Content-Length"])
        while len(held) < stop:
            if not more():
                raise ValueError("a WARC file ends inside a record")
        yield fields, bytes(held[end + 4:stop])
        at = stop + 4
        if at > 4 * READ_BYTES:
            while len(held) < at and more():
                pass
            del held[:at]
            at = 0


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``: record_id, record_type, refers_to,
    url, date, payload_digest, payload_bytes, and whether the stored payload is ``intact``.

    Size and digest are those of the full payload, also for a revisit, which stores none.
    """
    columns = ["record_id", "record_type", "refers_to", "url", "date", "payload_digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("content"):
                rows = []
                for fields, block in warc_records(file.as_py()):
                    head, payload = http_parts(block)
                    size = int(re.search(rb"\r\nContent-Length: (\d+)$", head)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = fields["WARC-Type"] == "response"
                    rows.append((
                        fields["WARC-Record-ID"], fields["WARC-Type"],
                        fields.get("WARC-Refers-To"), fields["WARC-Target-URI"],
                        fields["WARC-Date"], digest, size,
                        not stored or len(payload) == size
                        and hashlib.sha256(payload).hexdigest() == digest))
                if rows:
                    kinds = [pa.string()] * 6 + [pa.int64(), pa.bool_()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        [*columns, "payload_bytes", "intact"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(
        run, ", ".join(f"{c} string" for c in columns) + ", payload_bytes bigint, intact boolean")
