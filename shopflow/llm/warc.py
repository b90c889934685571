"""Web archives in the WARC format that hold every payload once.

Pages whose payload repeats that of another page become ``revisit`` records: headers that refer to the
``response`` record with the payload.  Only headers are shuffled to find repeats; the payloads that are
kept go from their table to the archives.  Reading takes any gzip-compressed archive, whatever
its payloads contain, record by record.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopflow.llm.scratch import Scratch

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
_BATCH_BYTES = 4 << 20


def _record_id(row_id: str, digest: str) -> Column:
    """A record's name, which follows from its row, so that revisits can name their response."""
    made = F.md5(F.concat_ws("/", F.col(row_id).cast("string"), F.col(digest)))
    parts = [F.substring(made, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts))


def _address(url: str) -> Column:
    """The url with blanks and control characters escaped, since a header ends with its line."""
    safe = F.transform(F.split(url, ""), lambda c: F.when(
        F.regexp_like(c, F.lit(r"^[\x00-\x20\x7F]\z")), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c)), 2, "0"))).otherwise(c))
    return F.when(F.regexp_like(url, F.lit(r"[\x00-\x20\x7F]")), F.array_join(safe, "")).otherwise(F.col(url))


def _record(kind: str, date: str, *fields: tuple[str, Column], body: Column) -> Column:
    """A record up to the empty lines that close it; fields without a value are left out."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(_END))
    named = [("WARC-Type", F.lit(kind)), ("WARC-Date", F.lit(date)), ("WARC-Record-ID", F.concat(F.lit("<"), _record_id("id", "digest"), F.lit(">"))),
             ("WARC-Target-URI", _address("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("Page-ID", F.col("id").cast("string")),
             *fields, ("Content-Type", F.lit("application/http; msgtype=response")),
             ("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_END), http, body).alias("value")


def write_archive(pages: DataFrame, path: str, scratch: Scratch, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", least_bytes: int = 1000, date: datetime | None = None) -> None:
    """Write one record per page to new gzip-compressed archives in the folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more in UTF-8, the one with the largest id is
    the response and the others revisit it; smaller payloads are all responses.  A null payload is
    empty, and a null url leaves its header out.  Pages without an id revisit one that has an id;
    where none has, all are responses.  Repeated rows are one record each: a response repeated with
    its id is written as often as it comes.
    """
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn("size", F.octet_length("payload").cast("long"))
    headers = scratch.table(rows.where(F.col("size") >= least_bytes).select("id", "url", "digest", "size"), "headers")
    # a payload that many pages share is one row here before it is shuffled
    originals = (headers.groupBy("digest").agg(F.max("id").alias("original"), F.max_by("url", "id").alias("original_url"), F.count("*").alias("pages"))
                 .where("pages > 1 AND original IS NOT NULL").drop("pages"))
    revisits = scratch.table(headers.join(originals, "digest").where("NOT id <=> original"), "revisits")
    known = revisits.select(F.col("id").alias("r_id"), F.col("digest").alias("r_digest")).distinct()
    responses = rows.join(known, rows.id.eqNullSafe(known.r_id) & (rows.digest == known.r_digest), "left_anti")
    records = responses.select(_record("response", written, body=F.col("payload"))).unionByName(revisits.select(_record(
        "revisit", written, ("WARC-Profile", F.lit(_PROFILE)),
        ("WARC-Refers-To", F.concat(F.lit("<"), _record_id("original", "digest"), F.lit(">"))),
        ("WARC-Refers-To-Target-URI", _address("original_url")), body=F.lit(""))))
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the stretches between empty lines, cut by the length that each record states."""
    end, held, made, size = _END.encode(), bytearray(), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in made], _RECORD.types[i]) for i in (0, 1)], schema=_RECORD)

    headers, wanted = None, 0
    for stretch in (s for b in batches for s in b.column(0)):
        held += stretch.as_py() + end
        while True:
            if headers is None:
                # a block that ends with a line break shifts the empty lines behind it
                blank = len(held) - len(held.lstrip(b"\r\n"))
                stop = held.find(end, blank)
                if stop < 0:
                    break
                first, *lines = held[blank:stop].decode("utf-8", "replace").split("\r\n")
                if not first.startswith("WARC/"):
                    raise ValueError(f"no record begins with {first[:40]!r}")
                headers = [(name.strip().lower(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
                wanted = int(dict(headers)["content-length"])
                del held[:stop + len(end)]
            if len(held) < wanted:
                break
            fields = dict(headers)
            body = held.find(end, 0, wanted) + len(end) if fields.get("content-type", "").startswith("application/http") else 0
            made.append((list(fields.items()), None if fields["warc-type"] == "revisit" else bytes(held[body:wanted])))
            size += wanted
            del held[:wanted]
            headers = None
            if size >= _BATCH_BYTES:
                yield batch()
                made, size = [], 0
    if headers is not None or held.strip(b"\r\n"):
        raise ValueError("an archive ends within a record")
    if made:
        yield batch()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives: ``record_id, type, page_id, url, digest, refers_to, payload``.

    One task reads an archive from end to end, holding one record at a time.  The payload is what follows
    the HTTP headers; revisits have none.  Fields that a record lacks are null.
    """
    stretches = spark.read.option("lineSep", _END).text(path).select(F.col("value").cast("binary").alias("value"))
    found = stretches.mapInArrow(_parse, "headers map<string,string>, payload binary")
    field, name = lambda key: F.col("headers")[key], lambda key: F.regexp_extract(F.col("headers")[key], "^<?(.*?)>?$", 1)
    return found.select(
        name("warc-record-id").alias("record_id"), field("warc-type").alias("type"), field("page-id").alias("page_id"),
        field("warc-target-uri").alias("url"), F.regexp_replace(field("warc-payload-digest"), "^sha1:", "").alias("digest"),
        name("warc-refers-to").alias("refers_to"), "payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with ``columns`` of each revisit taken from the response that it refers to.

    The page of that response comes as ``original``; it is null for other records.  Revisits of
    responses that ``records`` lacks keep nulls.
    """
    revisit = F.col("type") == "revisit"
    others = [c for c in records.columns if c not in columns]
    originals = (records.where(~revisit).select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), *columns)
                 .dropDuplicates(["refers_to"]))
    found = records.where(revisit).select(*others).join(originals, "refers_to", "left")
    kept = records.where(~revisit).withColumn("original", F.lit(None).cast(records.schema["page_id"].dataType))
    return kept.unionByName(found.select(*kept.columns))
