"""Web archives: writing pages as WARC captures, reading archives, and assembling transactions.

A capture is a response record, or a revisit record when an earlier page had
the same payload, with a request and a metadata record that name it in
``WARC-Concurrent-To``.  Spark's text source and sink do the file work, so
archives can lie wherever Spark reads and writes, compressed or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this many bytes on are stored once.
MIN_REVISIT_BYTES = 100
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SEPARATOR = "WARC/1."

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, fields map<string,string>, payload binary, complete boolean"
)


def _record_id(*parts: Column) -> Column:
    """A URN that depends only on the given values, so a task that runs again writes the same record."""
    digest = F.md5(F.concat_ws("\n", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    cuts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *cuts))


def _record(kind: str, record_id: Column, uri: Column, content_type: str, block: Column, *more: tuple[str, Column]) -> Column:
    headers = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))),
               ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                           "yyyy-MM-dd'T'HH:mm:ss'Z'")),
               ("WARC-Target-URI", uri), *more, ("Content-Type", F.lit(content_type)),
               ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), block)


def write_captures(pages: DataFrame, path: str) -> None:
    """Write each row of ``pages`` (``page_id, url, html``) as one capture into gzip-compressed archives.

    Of pages with equal payloads of at least :data:`MIN_REVISIT_BYTES` bytes
    the one with the smallest ``page_id`` is written in full and the others
    refer to it.  A null payload is empty.  Rows that agree in every column are
    one capture.  Line breaks in a URL are percent-encoded.
    """
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", uri.alias("uri"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    firsts = (pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min(F.struct("page_id", "uri")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    captures = pages.join(firsts, "digest", "left")
    own = _record_id(F.col("page_id"), F.col("uri"), F.col("digest"))
    original = _record_id(F.col("first.page_id"), F.col("first.uri"), F.col("digest"))
    concurrent = ("WARC-Concurrent-To", F.concat(F.lit("<"), own, F.lit(">")))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    url = F.col("uri")
    response = _record("response", own, url, "application/http; msgtype=response", F.concat(head, F.col("html")), digest)
    revisit = _record("revisit", own, url, "application/http; msgtype=response", head, digest,
                      ("WARC-Profile", F.lit(_REVISIT_PROFILE)),
                      ("WARC-Refers-To", F.concat(F.lit("<"), original, F.lit(">"))))
    request = _record("request", _record_id(own, F.lit("request")), url, "application/http; msgtype=request",
                      F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1\r\n\r\n")), concurrent)
    metadata = _record("metadata", _record_id(own, F.lit("metadata")), url, "application/warc-fields",
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
                       concurrent)
    repeats = F.col("first").isNotNull() & (own != original)
    (captures.select(F.explode(F.array(request, F.when(repeats, revisit).otherwise(response), metadata)).alias("value"))
     .write.options(**{"lineSep": "\r\n\r\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}).text(path))


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in block.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, value in pairs}


def parse_record(record: bytes) -> tuple | None:
    """One row of :data:`RECORD_SCHEMA` from the text after ``WARC/1.``; None for what holds no record."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _fields(head.partition(b"\r\n")[2])
    if not gap or "warc-type" not in headers:
        return None
    length = int(headers.get("content-length") or 0)
    block, kind = rest[:length], headers["warc-type"]
    fields, payload = headers, block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = headers | {f"http-{k}": v for k, v in _fields(http).items()}
    elif headers.get("content-type") == "application/warc-fields":
        fields = headers | _fields(block)
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return (bare("warc-record-id"), kind, bare("warc-concurrent-to"), bare("warc-refers-to"), headers.get("warc-target-uri"),
            headers.get("warc-payload-digest"), list(fields.items()), payload, len(rest) >= length)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from pieces of archives.  A record that holds the separator itself arrives in pieces and is joined again."""
    types = (pa.string(),) * 6 + (pa.map_(pa.string(), pa.string()), pa.binary(), pa.bool_())
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    open_file, open_record = None, b""

    def rows(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*records), types)], names)

    for batch in batches:
        done, size = [], 0
        for file, piece in zip(batch.column("file"), batch.column("piece")):
            file, piece = file.as_py(), piece.as_py()
            whole = parse_record(open_record) if open_record else None
            if whole and file == open_file and not whole[-1]:
                open_record += _SEPARATOR.encode() + piece
                continue
            if whole:
                done.append(whole)
                size += len(whole[7])
            open_file, open_record = file, piece
            if size > 8 << 20:
                yield rows(done)
                done, size = [], 0
        if done:
            yield rows(done)
    last = parse_record(open_record) if open_record else None
    if last:
        yield rows([last])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC 1.0 and 1.1 archives under ``path``, with the columns of :data:`RECORD_SCHEMA`.

    ``fields`` has the record's headers, those of its HTTP message prefixed
    with ``http-``, and the fields of a metadata record, names in lower case.
    A record that is cut off has ``complete`` false.
    """
    pieces = spark.read.option("lineSep", _SEPARATOR).text(path)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(
        _read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, response, request, metadata``.

    Request and metadata records join the response or revisit they are
    concurrent to.  Each nested column holds the record's own columns and is
    null where the archive lacks that record.  Of records repeated under one
    id, one counts.
    """
    own = [c for c in records.columns if c != "fields"]
    of = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), F.struct(*own, "fields")), ignorenulls=True)
    return (
        records.where(F.col("record_type").isin("response", "revisit", "request", "metadata"))
        .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))
    )


def captured_pages(captures: DataFrame) -> DataFrame:
    """What the archives hold of each page, with revisits traced to the response they refer to.

    ``captures`` comes from :func:`assemble_captures` over records with
    ``payload_bytes`` and ``payload_sha256``.  Returns ``page_id,
    payload_bytes, payload_digest, record_type, refers_to``.
    """
    pages = captures.where("response IS NOT NULL").select(
        "capture_id", F.expr("try_cast(metadata.fields['page-id'] AS BIGINT)").alias("page_id"),
        F.col("response.record_type").alias("record_type"), F.col("response.refers_to").alias("original"),
        F.col("response.payload_bytes").alias("bytes"), F.col("response.payload_sha256").alias("digest"))
    full = pages.where("record_type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"), F.col("bytes").alias("full_bytes"),
        F.col("digest").alias("full_digest"))
    # Responses refer to nothing, and only what refers to something is joined.
    traced = pages.where("original IS NOT NULL").join(full, "original", "left")
    whole = pages.where("original IS NULL").withColumns({c: F.lit(None).cast(full.schema[c].dataType) for c in full.columns[1:]})
    return traced.unionByName(whole).select(
        "page_id", F.coalesce("full_bytes", "bytes").cast("long").alias("payload_bytes"),
        F.coalesce("full_digest", "digest").alias("payload_digest"), "record_type", "refers_to")
