"""Web archives: captures to WARC files, and back to one row per capture.

Each capture is a transaction of three records. The response (or a revisit of
an equal earlier payload) is the centre; the request and the metadata record
name it in ``WARC-Concurrent-To``, and reading joins them through that id.
"""

from __future__ import annotations

import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm.rows import in_slices, stored

# A record ends with two line breaks, which the text writer puts after each row.
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("type", "record_id", "concurrent_to", "refers_to", "target_uri", "date", "http", "fields", "payload_bytes", "payload_digest", "payload")
DDL = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "http string, fields string, payload_bytes long, payload_digest string, payload binary"
)


def _record(kind: str, number: Column, part: str, url: Column, date: str, content_type: str, block: Column, more: list[Column]) -> Column:
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:capture:"), number, F.lit(f":{part}>\r\n"),
        F.lit("WARC-Target-URI: "), url, F.lit(f"\r\nWARC-Date: {date}\r\n"), *more,
        F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block,
    )


def write_archives(
    pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
    date: str = "2025-01-01T00:00:00Z", shortest: int = 1000, per_file: int = 5000, most_bytes: int = 1 << 29,
) -> None:
    """Write every row of ``pages`` as a capture to compressed archives in ``path``.

    Of captures with equal payloads of at least ``shortest`` bytes, the one with
    the largest id keeps the payload; the others revisit it. A null payload is
    empty, a null address ``urn:unknown``, and white space in an address is
    escaped. Rows without an id keep their payload. An archive holds at most
    ``per_file`` captures, and payloads of about ``most_bytes`` unless a single
    one is larger.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    own = pages.select(
        F.col(id).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("urn:unknown")), r"\s", "%20").alias("url"),
        body.alias("html"),
        F.octet_length(body).alias("size"),
        F.sha1(body).alias("digest"),
        F.monotonically_increasing_id().cast("string").alias("number"),
    )
    own = stored(own, "captures")
    long = own.where((F.col("size") >= shortest) & F.col("id").isNotNull())
    kept = long.groupBy("digest").agg(F.max(F.struct("id", "number")).alias("kept"), F.max("size").alias("size"))
    # Joined on more than the grouping key, so that a payload with very many copies can be split.
    known = long.join(kept, ["digest", "size"]).withColumn("kept", F.when(F.col("kept.number") != F.col("number"), F.col("kept")))
    rest = own.where((F.col("size") < shortest) | F.col("id").isNull()).withColumn("kept", F.lit(None).cast(known.schema["kept"].dataType))
    rows = known.unionByName(rest)

    number, address = F.col("number"), F.col("url")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    respond = "application/http; msgtype=response"
    response = _record("response", number, "response", address, date, respond, F.concat(head, F.col("html")), [digest])
    refers = F.concat(F.lit(f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: <urn:capture:"), F.col("kept.number"), F.lit(":response>\r\n"))
    revisit = _record("revisit", number, "response", address, date, respond, head, [digest, refers])
    beside = [F.concat(F.lit("WARC-Concurrent-To: <urn:capture:"), number, F.lit(":response>\r\n"))]
    asked = F.concat(F.lit("GET "), address, F.lit(f" HTTP/1.1{END}"))
    request = _record("request", number, "request", address, date, "application/http; msgtype=request", asked, beside)
    facts = F.concat_ws("\r\n", F.concat(F.lit("id: "), F.col("id").cast("string")), F.concat(F.lit("first-id: "), F.col("kept.id").cast("string")), F.lit(""))
    metadata = _record("metadata", number, "metadata", address, date, "application/warc-fields", facts, beside)
    answer = F.when(F.col("kept").isNull(), response).otherwise(revisit)
    made = rows.select("size", "number", F.concat_ws(END, request, answer, metadata).alias("value"))

    # Pages of a size at which per_file of them could be too many go to shelves. Each time
    # the size doubles, a shelf takes half as many consecutive rows.
    usual = max(1, most_bytes // per_file)
    fitting = F.greatest(F.lit(1), F.floor(per_file / F.pow(F.lit(2), F.ceil(F.log2(F.col("size") / usual)))))
    shelf = F.concat_ws("-", fitting.cast("string"), F.floor(F.col("number").cast("long") / fitting).cast("string"))
    large = made.where(F.col("size") > usual).select("value", shelf.alias("shelf"))
    for part, shelves in ((made.where(F.col("size") <= usual).select("value"), []), (large, ["shelf"])):
        part.write.mode("append").partitionBy(*shelves).option("lineSep", END).option("maxRecordsPerFile", per_file).option(
            "compression", "gzip"
        ).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := stream.readline()) and line.strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(archive: io.BufferedIOBase, payloads: bool = True):
    """The records of an uncompressed archive, one after the other.

    Sizes and digests are those of the bytes read; a revisit, which has no
    payload of its own, reports what its headers say of the payload it repeats.
    """
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:40]!r}")
        header = _headers(archive)
        block = archive.read(int(header["content-length"]))
        row = {
            "type": header.get("warc-type"), "record_id": header.get("warc-record-id"),
            "concurrent_to": header.get("warc-concurrent-to"), "refers_to": header.get("warc-refers-to"),
            "target_uri": header.get("warc-target-uri"), "date": header.get("warc-date"),
        }
        if header.get("content-type", "").startswith("application/http"):
            head, _, body = block.partition(END.encode())
            row["http"] = head.decode("utf-8", "replace")
            if row["type"] == "revisit":
                size = _headers(io.BytesIO(head)).get("content-length")
                row |= {"payload_bytes": size and int(size), "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:")}
            elif row["type"] == "response":
                row |= {"payload_bytes": len(body), "payload_digest": hashlib.sha1(body).hexdigest(), "payload": body if payloads else None}
        else:
            row["fields"] = block.decode("utf-8", "replace")
        yield row


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in ``path``, compressed or not."""

    def parse(batches):
        for batch in in_slices(batches, 1):
            raw = io.BytesIO(batch.column(0)[0].as_buffer())
            stream = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
            found = []
            for record in records(io.BufferedReader(stream) if stream is not raw else raw, payloads):
                found.append(record)
                if len(found) == 256:
                    yield _batch(found)
                    found = []
            if found:
                yield _batch(found)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(parse, DDL)


def _batch(found: list[dict]) -> pa.RecordBatch:
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(f) for r in found], types.get(f, pa.string())) for f in FIELDS], names=list(FIELDS))


def captures(found: DataFrame) -> DataFrame:
    """One nested row for each transaction among the records ``found``.

    ``request``, ``response`` and ``metadata`` hold the record of that kind, or
    null where the archives lack it; a revisit is a response. If several records
    of a kind belong to one response, the one with the largest id stands.
    Records without any id are left out.
    """
    parts = {
        "request": (F.col("type") == "request", ["record_id", "http"]),
        "response": (
            F.col("type").isin("response", "revisit"),
            ["record_id", "type", "http", "refers_to", "payload_bytes", "payload_digest", "payload"],
        ),
        "metadata": (F.col("type") == "metadata", ["record_id", "fields"]),
    }
    centre = F.coalesce("concurrent_to", "record_id")
    nested = [F.max(F.when(is_kind, F.struct(*columns))).alias(name) for name, (is_kind, columns) in parts.items()]
    return (
        found.withColumn("transaction", centre)
        .where("transaction is not null")
        .groupBy("transaction")
        .agg(F.max("target_uri").alias("target_uri"), F.max("date").alias("date"), *nested)
    )


def field(name: str) -> Column:
    """The value of the line ``name`` in a capture's metadata record."""
    found = F.regexp_extract("metadata.fields", rf"(?m)^{name}: (.*?)\r?$", 1)
    return F.when(found != "", found)
