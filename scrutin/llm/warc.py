"""Web pages written to WARC archives and read back in parallel.

Each record is a gzip member of its own, as the format asks. Of pages with equal payloads one
becomes a response record and the others revisit it. The reader splits archives at arbitrary
bytes: a task looks for the gzip magic in its range, accepts a candidate only if it decodes to
a WARC header, and owns the records that start inside the range, reading the last one beyond
its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.session import checkpoint_dir, cut_lineage

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
CHUNK = 1 << 18
MOST_TASKS = 20_000  # of one read; a task takes several ranges beyond that
ARCHIVE_BYTES = 256 << 20
DATE = "2020-01-01T00:00:00Z"  # pages carry no crawl time
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _open(uri: str, write: bool = False):
    """A file in any store that Arrow reaches by URI, local paths included."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    if write:
        store.create_dir(path.rpartition("/")[0], recursive=True)
        return store.open_output_stream(path, compression=None)
    return store.open_input_file(path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit (``refers_to`` given) carries no payload, only its digest and length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    name = f"page:{page_id}" if page_id is not None else f"uuid:{uuid.uuid4()}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:{name}>", f"WARC-Date: {DATE}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(raw: bytes) -> dict:
    """The fields of a decompressed record; digest and length of a response come from its payload itself."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Record-ID"])
    kind, stated = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and digest(payload) != stated:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    to = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get("WARC-Refers-To", ""))
    size = len(payload) if kind == "response" else int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"page_id": int(page[1]) if page else None, "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": stated, "record_type": kind, "refers_to": int(to[1]) if to else None,
            "payload": payload if kind == "response" else None}


def records(file, start: int, end: int) -> Iterator[bytes]:
    """Decompressed records that start in bytes [start, end) of an open archive."""
    file.seek(start)
    held, at = b"", start  # bytes read but not used, and the place of the first of them

    def more(n: int) -> bool:
        nonlocal held
        while len(held) < n:
            chunk = file.read(CHUNK)
            if not chunk:
                return False
            held += chunk
        return True

    while True:  # the first record of the range
        more(4096)
        spot = held.find(MAGIC)
        skip = spot if spot >= 0 else max(0, len(held) - 2)
        if spot < 0 and len(held) < 3 or at + skip >= end:
            return
        held, at = held[skip:], at + skip
        if spot >= 0:
            more(4096)
            try:
                if zlib.decompressobj(31).decompress(held[:4096], 16).startswith(b"WARC/1."):
                    break
            except zlib.error:
                pass
            held, at = held[1:], at + 1
        elif not more(4096) and len(held) < 3:
            return
    while at < end and more(1):
        reader, parts, used = zlib.decompressobj(31), [], 0
        while not reader.eof:
            if not held and not more(1):
                raise ValueError("an archive ends inside a record")
            parts.append(reader.decompress(held))
            used += len(held) - len(reader.unused_data)
            held = reader.unused_data
        at += used
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; return their paths and sizes.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    page_id is the response (and any row that repeats its id); shorter ones are all responses.
    A null html is an empty payload; a page without an id can revisit but not be revisited.
    A task that runs again writes new files, and only those that are returned count.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("_same"))
    latest = (rows.where(F.length("html") >= min_bytes).groupBy(F.col("_same").alias("_key")).agg(F.max("page_id").alias("_first")))
    marked = rows.join(latest, F.col("_same") == F.col("_key"), "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, done = None, "", []
        for batch in batches:
            for page_id, url, body, to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out = _open(path, write=True)
                out.write(record(None if pd.isna(page_id) else int(page_id), url, bytes(body), None if pd.isna(to) else int(to)))
                if out.tell() >= ARCHIVE_BYTES:
                    done.append((path, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((path, out.tell()))
            out.close()
        yield pd.DataFrame(done, columns=["path", "bytes"])

    # ids as text: pandas would turn long columns with nulls into floats and lose digits
    as_text = marked.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
    return cut_lineage(as_text.mapInPandas(write, "path string, bytes long"))


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives in ``files`` (path, bytes); long archives are read by many tasks."""
    splits = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with _open(path) as file:
                    found, held = [], 0
                    for raw in records(file, int(start), int(start) + split_bytes):
                        found.append(parse(raw))
                        held += len(raw)
                        if held > CHUNK * 64:
                            yield _frame(found)
                            found, held = [], 0
                    yield _frame(found)

    # a split is a tiny row but much work, so the number of tasks is set here, not by row sizes
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return splits.repartition(min(int(tasks), MOST_TASKS)).mapInPandas(read, RECORD)


def _frame(found: list[dict]) -> pd.DataFrame:
    columns = [c.split()[0] for c in RECORD.split(", ")]
    frame = pd.DataFrame(found, columns=columns, dtype="object")
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back: what each record says of its page."""
    folder = f"{checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    files = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
