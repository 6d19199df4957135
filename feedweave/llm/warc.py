"""Write web pages as WARC archives and read them back.

A record of the archive is a row of a text table whose line separator is the blank
line that ends a record, so Spark's own writer makes the files.  Payloads travel in
chunked transfer framing.  Long records are cut into segments, which may end up in
different files.  A payload that occurs again is stored once; the others revisit it.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.lookup import lookup_join
from feedweave.session import run_dir
from feedweave.sources.tables import read_table

CRLF = "\r\n"
FRAMED = re.compile(rb"[0-9A-Fa-f]+[ \t]*(;[^\r\n]*)?\r\n")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORDS = (
    "record_id string, page_id long, url string, date string, record_type string, refers_to long, digest string, "
    "segment int, total long, http boolean, block binary"
)
#: What a record says of itself; the same for all its segments.
ABOUT = ["page_id", "url", "date", "record_type", "refers_to", "digest", "http"]
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _pieces(text: str, chars: int) -> Column:
    """A text cut into pieces of `chars` code points; an empty one gives one empty piece."""
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / chars)
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.substring(text, (i * chars + 1).cast("int"), F.lit(chars)))


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit("")) for name, value in fields])


def archive_records(pages: DataFrame, revisit_bytes: int = 100, chunk_chars: int = 8192, segment_chars: int = 32768) -> DataFrame:
    """(record): the text of each WARC record of the pages (page_id, html, and url if there is one).

    A page without a url gets the address urn:page:<page_id>; white space and control
    characters in urls are percent-encoded.  Ids of pages lie in fields of their own.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least `revisit_bytes`, that with the smallest page_id is the
    response and the others revisit it; shorter ones are all responses.  Rows that
    also share the smallest page_id are all responses, and pages without an id too.
    """
    named = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    url = F.col("url").cast("string") if "url" in pages.columns else F.lit(None).cast("string")
    for code in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    payload = pages.select(F.col("page_id").cast("long"), F.coalesce(F.nullif(url, F.lit("")), named).alias("url"), F.coalesce("html", F.lit("")).alias("payload"))
    payload = payload.withColumn("digest", F.sha2("payload", 256))
    copies = payload.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
    copies = copies.agg(F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    known = lookup_join(payload, copies, ["digest"], "page_id").withColumn("refers_to", F.expr("if(page_id != first, first, null)"))
    framed = F.concat(
        F.lit(f"{HTTP}Transfer-Encoding: chunked{CRLF}{CRLF}"),
        F.array_join(F.transform(F.filter("chunks", lambda c: c != ""), lambda c: F.concat(F.lower(F.hex(F.octet_length(c).cast("long"))), F.lit(CRLF), c, F.lit(CRLF))), ""),
        F.lit(f"0{CRLF}{CRLF}"),
    )
    stub = F.concat(F.lit(HTTP + "Content-Length: "), F.octet_length("payload").cast("string"), F.lit(CRLF + CRLF))
    blocks = (
        known.withColumn("chunks", _pieces("payload", chunk_chars))
        .withColumn("block", F.when(F.col("refers_to").isNull(), framed).otherwise(stub))
        .withColumn("record_id", F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))
        .withColumn("total", F.octet_length("block"))
        .select("page_id", "url", "first_url", "digest", "refers_to", "record_id", "total", F.posexplode(_pieces("block", segment_chars)).alias("at", "part"), F.length("block").alias("chars"))
    )
    last, several = F.floor((F.col("chars") - 1) / segment_chars), F.col("chars") > segment_chars
    kind = F.when(F.col("at") > 0, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    again, now = F.col("refers_to").isNotNull() & (F.col("at") == 0), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = _fields(
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.when(F.col("at") == 0, F.col("record_id")).otherwise(F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        ("WARC-Date", now),
        ("WARC-Target-URI", F.col("url")),
        ("Page-ID", F.col("page_id")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Profile", F.when(again, IDENTICAL)),
        ("WARC-Refers-To-Target-URI", F.when(again, F.col("first_url"))),
        ("Refers-To-Page-ID", F.col("refers_to")),
        ("WARC-Segment-Number", F.when(several, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(F.col("at") > 0, F.col("record_id"))),
        ("WARC-Segment-Total-Length", F.when(several & (F.col("at") == last), F.col("total"))),
        ("Content-Type", F.when(F.col("at") == 0, "application/http;msgtype=response")),
        ("Content-Length", F.octet_length("part")),
    )
    return blocks.select(F.concat(F.lit("WARC/1.1" + CRLF), head, F.lit(CRLF), F.col("part")).alias("record"))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 2000, **options) -> None:
    """Write the pages' records as gzip-compressed WARC files to a new folder."""
    writer = archive_records(pages, **options).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed or not; Content-Length alone tells where a block ends.

    Any tool's records will do: fields that a record lacks are null.
    """
    with gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content) as file:
        while version := file.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields: dict[str, str] = {}
            while line := file.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            length = int(fields["content-length"])
            block = file.read(length)
            if len(block) < length:
                raise ValueError(f"{fields.get('warc-record-id')} is cut short")
            page, refers, total, segment = (int(fields[x]) if x in fields else None for x in ("page-id", "refers-to-page-id", "warc-segment-total-length", "warc-segment-number"))
            yield {
                "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
                "page_id": page, "url": fields.get("warc-target-uri", "").strip("<>") or None, "date": fields.get("warc-date"),
                "record_type": fields.get("warc-type"), "refers_to": refers, "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                "segment": segment or 0, "total": total, "http": fields.get("content-type", "").lower().startswith("application/http"), "block": block,
            }


def open_block(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP message, freed from chunked framing, and the length that it states or has.

    Many crawlers store the payload unframed but keep the field that says otherwise; it is taken as it is then.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip().lower() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding") != b"chunked" or not FRAMED.match(body):
        length = fields.get(b"content-length", b"")
        return body, int(length) if length.isdigit() and not body else len(body)
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    payload = b"".join(parts)
    return payload, len(payload)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split(" ")[0] for f in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[f.split(" ")[1]]) for n, f in zip(names, RECORDS.split(", "), strict=True)])
    for batch in batches:
        for content in batch.column("content"):
            found: list[dict] = []
            for record in parse_archive(content.as_py()):
                found.append(record)
                if len(found) == 200:
                    yield pa.RecordBatch.from_pylist(found, schema=schema)
                    found = []
            yield pa.RecordBatch.from_pylist(found, schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, date, record_type, refers_to, digest, payload, payload_bytes) of each record in a folder of archives.

    Segments are grouped by the record they continue, put in order and checked against
    the stated total length; an incomplete record raises an error.  A revisit has an
    empty payload, and the length and digest of the one it refers to.  Archives of other
    tools have no page ids; blocks that are no HTTP message are payloads as a whole.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, RECORDS)
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block", "total", *ABOUT)))
    joined = records.filter("segment > 0").groupBy("record_id").agg(ordered.alias("parts")).select(
        "record_id", "parts", F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p.block)).alias("block"),
    )
    complete = "octet_length(block) = element_at(parts, -1).total and element_at(parts, -1).segment = size(parts)"
    checked = F.expr(f"if({complete}, block, raise_error(concat('segments are missing: ', record_id)))")
    whole = records.filter("segment = 0").select(*ABOUT, "block")
    again = joined.select(*[F.col("parts")[0][c].alias(c) for c in ABOUT], checked.alias("block"))

    @F.arrow_udf("struct<payload: binary, payload_bytes: bigint>")
    def opened(blocks: pa.Array, http: pa.Array) -> pa.Array:
        found = [open_block(b.as_py()) if h.as_py() else (b.as_py(), len(b.as_py())) for b, h in zip(blocks, http, strict=True)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int64())], names=["payload", "payload_bytes"])

    return whole.unionAll(again).withColumn("message", opened("block", "http")).select(
        *ABOUT[:-1], "message.payload", "message.payload_bytes"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back, and say what each page's record holds."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    digest = F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return read_archives(spark, path).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
