"""Web archives (WARC 1.1): pages written as records, and records read back whole.

Long payloads are cut into a first segment and continuation records. Reading groups the
segments of a record by the id of its first one, puts them in order, checks their total length and
undoes chunked transfer framing. A page whose payload another page has too is a revisit record,
which refers to that page and has no payload of its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.storage import stored
from featurelab.llm.words import sliced

#: Bytes of a record's block before it is continued in another record.
SEGMENT = 32 << 10
#: Bytes of a chunk of the transfer framing.
CHUNK = 8 << 10

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, page_id string, url string, type string, segment int, total_length long, refers_to string, digest string, block binary"
_NAMES = [part.split()[0] for part in _RECORD.split(", ")]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id) -> str:
    """The record id of a page: the same page always has the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _record(kind: str, record_id: str, block: bytes, fields: list[tuple[str, object]]) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head if v is not None).encode() + b"\r\n" + block


def page_records(page_id, url: str | None, payload: bytes, refers_to, date: str) -> list[bytes]:
    """A page's records without the blank lines that end them."""
    digest, own = f"sha1:{payload_digest(payload)}", record_uri(page_id)
    same = [("WARC-Date", date), ("WARC-Target-URI", " ".join((url or "").split()) or None), ("X-Page-ID", page_id), ("WARC-Payload-Digest", digest)]
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        return [_record("revisit", own, head, [*same, ("WARC-Profile", _PROFILE), ("WARC-Refers-To", record_uri(refers_to)), ("X-Refers-To-Page-ID", refers_to)])]
    framed = b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in (payload[k : k + CHUNK] for k in range(0, len(payload), CHUNK)))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + framed + b"0\r\n\r\n"
    parts = [block[k : k + SEGMENT] for k in range(0, len(block), SEGMENT)]
    if len(parts) == 1:
        return [_record("response", own, block, same)]
    records = [_record("response", own, parts[0], [*same, ("WARC-Segment-Number", 1)])]
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        fields = [("WARC-Date", date), ("WARC-Segment-Origin-ID", own), ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", total)]
        records.append(_record("continuation", record_uri(f"{page_id}/{number}"), part, fields))
    return records


def write_archives(df: DataFrame, id_col: str, url_col: str, html_col: str, path: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write every row of ``df`` as a page into new gzip-compressed archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is a
    response and the others are revisits. A null page is an empty payload and a null url is left out.
    Ids are whole numbers, unique and never null. An empty table gives archives without records.
    """
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    digests = stored(pages.where(F.length("payload") >= least_bytes).select("id", F.sha2("payload", 256).alias("same")), "page-digests")
    firsts = stored(digests.groupBy("same").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1").select("same", "refers_to"), "first-pages")
    revisits = stored(digests.join(firsts, "same").where("id != refers_to").select("id", "refers_to"), "revisits")

    def written(batches):
        for batch in sliced(batches):
            records = [r for page in zip(*(c.to_pylist() for c in batch.columns)) for r in page_records(*page, date)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text writer puts out a column's bytes as they are; records end with two line breaks.
    rows = pages.join(revisits, "id", "left").select("id", "url", "payload", "refers_to")
    rows.mapInArrow(written, "record binary").select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parsed(batches):
    """Arrow batches (archive content) to records, one after the other by their content lengths."""
    for batch in batches:
        for content in batch.column(0):
            archive, rows, held = gzip.GzipFile(fileobj=io.BytesIO(memoryview(content.as_buffer()))), [], 0
            while line := archive.readline():
                if not line.strip():
                    continue
                fields = {}
                while (line := archive.readline()).strip():
                    name, _, value = line.decode().partition(":")
                    fields[name.lower()] = value.strip()
                block = archive.read(length := int(fields["content-length"]))
                if len(block) < length:
                    raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
                total = fields.get("warc-segment-total-length")
                rows.append((
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]), fields.get("x-page-id"), fields.get("warc-target-uri"),
                    fields["warc-type"], int(fields.get("warc-segment-number", 0)), int(total) if total else None,
                    fields.get("x-refers-to-page-id"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, block,
                ))
                held += length
                if held > 8 << 20:
                    yield _table(rows)
                    rows, held = [], 0
            yield _table(rows)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], _NAMES)


def unframed(block: bytes) -> tuple[bytes, int]:
    """An HTTP response's payload without chunked framing, and the payload's length by its head."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            payload = b"".join(parts)
            return payload, len(payload)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _opened(batches):
    for batch in sliced(batches):
        bodies = [unframed(block) for block in batch.column("block").to_pylist()]
        told = batch.column("digest").to_pylist()
        for kind, digest, (payload, _) in zip(batch.column("type").to_pylist(), told, bodies):
            if kind == "response" and digest and payload_digest(payload) != digest:
                raise ValueError(f"a payload does not match its digest {digest}")
        columns = [batch.column(c) for c in ("page_id", "url", "type", "refers_to", "digest")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([n for _, n in bodies], pa.int64()), pa.array([p for p, _ in bodies], pa.binary())],
            ["page_id", "url", "type", "refers_to", "digest", "payload_bytes", "payload"],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives under ``path``: page_id, url, type, refers_to, digest, payload_bytes and payload.

    Fails if a record is cut short, segments are missing or a payload does not match its digest.
    A revisit has no payload; ``payload_bytes`` is then the length of the one it refers to.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, _RECORD)
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    segments = F.array_sort(F.collect_list(F.struct("segment", "block")))
    complete = (F.size("parts") == F.element_at("parts", -1)["segment"]) & (F.length("block") == F.col("total_length"))
    joined = (
        records.where("segment > 0")
        .groupBy("record_id")
        .agg(*map(first, ("page_id", "url", "type", "refers_to", "digest")), F.max("total_length").alias("total_length"), segments.alias("parts"))
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda block, part: F.concat(block, part["block"])))
        .withColumn("block", F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of record "), "record_id"))))
    )
    columns = ["page_id", "url", "type", "refers_to", "digest", "block"]
    whole = records.where("segment = 0").select(columns).unionByName(joined.select(columns))
    return whole.mapInArrow(_opened, "page_id string, url string, type string, refers_to string, digest string, payload_bytes long, payload binary")
