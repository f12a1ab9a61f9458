"""Write pages to WARC archives and read archives back.

Archives are gzipped WARC 1.1 files.  Payloads are stored as HTTP responses in
chunked transfer framing, and records longer than a segment are split into
continuation records.  The reader streams each file record by record, joins
the segments of a record by its id, checks the total length and removes the
framing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tonnage.llm.tables import join_groups
from tonnage.sinks.storage import materialize

VERSION = b"WARC/1.1\r\n"
BREAK = b"\r\n\r\n" + VERSION
#: Longest block of one record, and longest chunk of the transfer framing.
SEGMENT_BYTES, CHUNK_BYTES = 1 << 20, 1 << 14
#: Payloads shorter than this are always stored in full.
SHORTEST_SHARED = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunk(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing; no chunk holds the whole of a record break."""
    parts, start = [], 0
    while start < len(payload):
        stop = min(start + size, len(payload))
        found = payload.find(BREAK, start, stop)
        if found >= 0:
            stop = found + 4
        parts.append(b"%x\r\n%b\r\n" % (stop - start, payload[start:stop]))
        start = stop
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunk(body: bytes) -> bytes | None:
    """The payload of chunked framing, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[line + 2 + size:line + 4 + size] != b"\r\n":
            return None
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without its version line and closing break, which the archive's line separator adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items() if value is not None)
    return head.encode() + b"\r\n" + block


def record_id(page: object, digest: str) -> str:
    """The id of a page's record: the same page with the same payload has the same one."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(f'{page} {digest}'.encode()).digest())}>"


def records(page: object, url: str | None, payload: bytes, digest: str, refers_to: object, segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    own = record_id(page, digest)
    fields = {
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Target-URI": url and "".join(url.split()), "X-Page": page,
    }
    if refers_to is not None:
        target = record_id(refers_to, digest)
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": own, "WARC-Refers-To": target, **fields}, b"")
        return
    block = HTTP_HEAD + chunk(payload)
    if len(block) <= segment:
        yield record({"WARC-Type": "response", "WARC-Record-ID": own, "Content-Type": "application/http", **fields}, block)
        return
    for number, start in enumerate(range(0, len(block), segment), 1):
        last = start + segment >= len(block)
        yield record(
            {"WARC-Type": "continuation" if number > 1 else "response", "WARC-Record-ID": own if number == 1 else record_id(f"{own} {number}", digest),
             "WARC-Segment-Origin-ID": own if number > 1 else None, "WARC-Segment-Number": number,
             "WARC-Segment-Total-Length": len(block) if last else None, **(fields if number == 1 else {"WARC-Date": fields["WARC-Date"]})},
            block[start:start + segment])


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every page to archives in the folder ``path``.

    Of pages with equal payloads of at least ``SHORTEST_SHARED`` bytes, the one
    with the smallest id is stored and the others refer to it.  A null payload
    is empty.  Rows that repeat an id and a payload are one record, written
    again; the reader returns it once.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.filter(F.octet_length("payload") >= SHORTEST_SHARED).groupBy("digest")
        .agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    rows = join_groups(rows, shared, ["digest"])
    rows = rows.withColumn("first", F.when(F.col("first") != F.col("page"), F.col("first")))
    # A revisit holds no payload.
    rows = rows.withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                out = [x for row in batch.slice(start, 256).to_pylist()
                       for x in records(row["page"], row["url"], row["payload"] or b"", row["digest"], row["first"], segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    laid = rows.select("page", "url", "payload", "digest", "first").mapInArrow(lay_out, "value binary")
    # Spark's text writer puts out the bytes of each value as they are, and commits whole files only.
    laid.select(F.concat(F.lit(VERSION), "value", F.lit(b"\r\n")).cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder: its header ``fields`` (names in lower case) and its ``block``.

    Files are gzipped, so that one task reads a file from start to end.  The
    reader cuts at record breaks; a payload that holds a break itself is put
    together again by its stated length.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields: dict[str, str] = {}
        held, missing, file = [], -1, None
        for batch in batches:
            done: list[tuple[list, bytes]] = []
            for value, name in zip(batch["value"], batch["file"]):
                piece, name = value.as_py(), name.as_py()
                if missing < 0 or name != file:
                    head, _, block = piece.removeprefix(VERSION).partition(b"\r\n\r\n")
                    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")) if v}
                    held, missing, file = [block], int(fields.get("content-length", 0)) - len(block), name
                else:
                    held += [BREAK, piece]
                    missing -= len(BREAK) + len(piece)
                if missing <= 0:
                    block = b"".join(held)
                    done.append((list(fields.items()), block[:int(fields.get("content-length", 0))]))
                    missing = -1
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x for x, _ in done], pa.map_(pa.string(), pa.string())), pa.array([x for _, x in done], pa.binary())],
                    ["fields", "block"])

    pieces = spark.read.option("lineSep", BREAK.decode()).text(path)
    return pieces.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file")).mapInArrow(
        parse, "fields map<string,string>, block binary")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages stored in the archives of a folder, their segments joined and their framing removed.

    Returns one row per record: ``record`` (its id), ``type``, ``page`` (as
    text), ``target`` (the record that a revisit refers to), ``stated`` (the
    digest in its header), ``joined`` (no segment is missing and the total
    length agrees), ``payload`` (null for revisits and where the framing is
    broken), ``payload_bytes`` and ``payload_digest``.
    """
    field = lambda name: F.col("fields")[name]
    found = read_records(spark, path).select(
        F.coalesce(field("warc-segment-origin-id"), field("warc-record-id")).alias("record"),
        field("warc-segment-number").cast("int").alias("segment"), field("warc-segment-total-length").cast("long").alias("total"),
        field("warc-type").alias("type"), field("x-page").alias("page"), field("warc-refers-to").alias("target"),
        field("warc-payload-digest").alias("stated"), "block",
    )
    whole = found.filter("segment is null").select("record", "type", "page", "target", "stated", "block", F.lit(True).alias("joined"))
    ordered = F.array_sort(F.collect_set(F.struct("segment", "block")))
    split = found.filter("segment is not null").groupBy("record").agg(
        F.max(F.when(F.col("segment") == 1, F.struct("type", "page", "target", "stated"))).alias("head"), ordered.alias("parts"), F.max("total").alias("total"))
    # Strings of Spark are bytes, so array_join puts blocks together as they are.
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    split = split.withColumn("block", block).select(
        "record", "head.*", "block",
        ((F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))).alias("joined"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                payloads = []
                for value, kind in zip(part["block"], part["type"]):
                    head, _, body = value.as_py().partition(b"\r\n\r\n")
                    chunked = b"transfer-encoding: chunked" in head.lower()
                    payloads.append(None if kind.as_py() == "revisit" else dechunk(body) if chunked else body)
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in ("record", "type", "page", "target", "stated", "joined")] + [pa.array(payloads, pa.binary())],
                    ["record", "type", "page", "target", "stated", "joined", "payload"])

    pages = whole.unionByName(split).mapInArrow(
        unpack, "record string, type string, page string, target string, stated string, joined boolean, payload binary")
    return pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})


def stored_pages(spark: SparkSession, path: str) -> DataFrame:
    """How each page is stored; a revisit takes its length and digest from the record it refers to.

    Returns one row per record id: ``page`` (as text), ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` (the page that a
    revisit refers to, else null) and ``complete`` (all segments are there, and
    the payload has the digest that the record states).
    """
    pages = materialize(read_pages(spark, path).drop("payload").dropDuplicates(["record"]), "stored-pages")
    stored = pages.filter("type = 'response'").select(
        "page", F.col("type").alias("record_type"), "payload_bytes", "payload_digest", F.lit(None).cast("string").alias("refers_to"),
        (F.col("joined") & (F.concat(F.lit("sha256:"), "payload_digest") == F.col("stated"))).alias("complete"))
    targets = pages.filter("type = 'response'").select(
        F.col("record").alias("target"), F.col("page").alias("refers_to"), "payload_bytes", F.col("payload_digest"))
    revisits = join_groups(pages.filter("type = 'revisit'").select("page", "type", "target", "stated"), targets, ["target"])
    return stored.unionByName(revisits.select(
        "page", F.col("type").alias("record_type"), "payload_bytes", "payload_digest", "refers_to",
        F.coalesce(F.concat(F.lit("sha256:"), "payload_digest") == F.col("stated"), F.lit(False)).alias("complete")))
