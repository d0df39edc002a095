"""Web pages as WARC archives, and one ordered index over all of them.

Pages are written to compressed archives, one gzip member per record. A payload
seen before is written as a revisit of its first capture. Reading an archive
gives a run of index lines sorted by URL key and time. Runs are merged k ways
with a loser tree, one range of keys per task, into globally ordered histories.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.storage import Workspace, open_store, scatter

LEAST_REVISIT_BYTES = 100
LINES_PER_RANGE = 100_000
INDEX = "page_id long, url_key string, captured_at string, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, position long"


def url_key(url: str | None) -> str:
    """A URL with its host's names reversed, so that pages of a domain sort together."""
    parts = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)", url or "", re.I | re.S)
    host = parts[1].lower().removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}){parts[2] or '/'}"


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, captured_at: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit names its first capture and leaves the payload out."""
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url))
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        body += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_records(source) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and payload of each record of an archive."""
    position, data = 0, b""
    while True:
        data = data or source.read(1 << 20)
        if not data:
            return
        member, parts, used = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data and not (data := source.read(1 << 20)):
                raise EOFError("the archive ends inside a record")
            parts.append(member.decompress(data))
            used += len(data) - len(member.unused_data)
            data = member.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        body = body[:int(fields["Content-Length"])]
        yield position, fields, body.partition(b"\r\n\r\n")[2]
        position += used


def index_line(archive: str, position: int, fields: dict[str, str], payload: bytes) -> dict:
    """What the index keeps of a record; a response's length and digest come from its payload."""
    response = fields["WARC-Type"] == "response"
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)) if int(m[1], 16) <= 32 or m[1] == "25" else m[0], url)
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": page("WARC-Record-ID"), "url_key": url_key(url), "captured_at": fields["WARC-Date"], "url": url,
        "payload_bytes": len(payload) if response else int(fields["X-Payload-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"], "refers_to": None if response else page("WARC-Refers-To"), "archive": archive, "position": position,
    }


def merge_runs(runs: list[list], key) -> Iterator:
    """Merge sorted runs with a loser tree: one comparison per level for each line."""
    k = len(runs)
    if not k:
        return
    at = [0] * k
    heads = [(0, key(run[0]), i) if run else (1, (), i) for i, run in enumerate(runs)]
    losers = [-1] * k

    def play(node: int) -> int:
        """The winner below a node; every inner node keeps the loser."""
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    best = play(1) if k > 1 else 0
    while heads[best][0] == 0:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = (0, key(runs[best][at[best]]), best) if at[best] < len(runs[best]) else (1, (), best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def history_order(line: dict) -> tuple:
    return line["url_key"], line["captured_at"], line["page_id"]


def write_archives(pages: DataFrame, space: Workspace, captured_at: str) -> DataFrame:
    """Write every page as a record; return the archives of finished tasks."""
    folder = space.folder("archives")
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_store(folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    page_id, url, data, digest, refers_to = (v.as_py() for v in row)
                    out = out or fs.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(gzip.compress(record_bytes(page_id, url, data, digest, captured_at, refers_to), 5, mtime=0))
        finally:
            if out is not None:
                out.close()
        if out is not None:
            yield pa.record_batch({"archive": [name]})

    return space.save(rows.mapInArrow(write, "archive string"), "archive-list").withColumn("folder", F.lit(folder))


def read_archives(archives: DataFrame) -> DataFrame:
    """Index lines of all records, each archive's lines sorted as one run."""
    schema = pa.schema([("page_id", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("position", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_store(row["folder"])
                with fs.open_input_stream(f"{path}/{row['archive']}", compression=None) as source:
                    lines = [index_line(row["archive"], *record) for record in read_records(source)]
                yield pa.RecordBatch.from_pylist(sorted(lines, key=history_order), schema=schema)

    return scatter(archives, "archive").mapInArrow(read, INDEX)


def ascending_runs(lines: Iterable[dict]) -> list[list[dict]]:
    """Cut lines into runs wherever their order falls; sorted runs that follow each other come out as they went in."""
    runs, last = [], None
    for line in lines:
        order = history_order(line)
        if last is None or order < last:
            runs.append([])
        runs[-1].append(line)
        last = order
    return runs


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs into one order by URL key, time and page.

    Each task gets one range of keys and merges the parts of all runs in it, which
    keep their order through the shuffle. The number of ranges grows with the index,
    so that a task holds about ``LINES_PER_RANGE`` lines at most, also where one host
    has most pages. The order holds within and across the result's partitions.
    """
    ranges = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), runs.count() // LINES_PER_RANGE + 1)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        lines = merge_runs(ascending_runs(line for batch in itertools.chain([first], batches) for line in batch.to_pylist()), history_order)
        while part := list(itertools.islice(lines, 10_000)):
            yield pa.RecordBatch.from_pylist(part, schema=first.schema)

    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merge, INDEX)


def capture_histories(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages and return the merged index of the archives.

    Takes ``page_id`` (unique), ``url`` and ``html`` (null: empty payload). Of
    pages with equal payloads of 100 bytes or more, the smallest ``page_id`` is the
    response and the others revisit it. Pages carry no time of capture, so all get
    ``captured_at``. A null URL sorts first. An empty table gives an empty index.
    """
    space = Workspace(pages.sparkSession)
    return merge_index(space.save(read_archives(write_archives(pages, space, captured_at)), "index-runs"))
