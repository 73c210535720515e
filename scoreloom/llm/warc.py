"""Web pages as WARC archives, and capture histories merged from them.

Each page becomes a record. Of pages with the same payload one holds it and the
others refer to it. Archives are read as streams, so no task holds one whole.
Each gives a run of captures sorted by URL key and time; runs are cut into ranges
of the key, and each range merges its runs from disk with a loser tree, so the
whole result is in order.
"""

from __future__ import annotations

import hashlib
import tempfile
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, new_output_dir
from ..sources.tables import read_table
from .grouping import attach_groups, may_match

# Smaller payloads are always stored.
MIN_SHARED_BYTES = 100

RECORDS_PER_FILE = 5_000

# Captures that one task merges, on average.
RANGE_ROWS = 100_000

# Captures of a run that are read from disk at once, and merged captures sent on at once.
RUN_ROWS, SENT_ROWS = 100, 10_000

# Time of capture for pages that come without one.
CAPTURED = "2024-01-01T00:00:00Z"

RECORD_END = "\r\n\r\n"
PAGE = "urn:page:"
CAPTURE = ("archive string, record long, url_key string, captured_at string, page_id long, url string,"
           " record_type string, payload_bytes long, payload_digest string, refers_to long")
FIELDS = [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, CAPTURE.split(","))]


def with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, digest, bytes, original, html) of all ``pages``; the smallest page_id of equal payloads holds it.

    ``original`` is the page that holds the payload, and null where that is the
    page itself. Only then html is given. Pages are compared by a table of their
    digests, and only html of pages that may be copies is shuffled.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("bytes"),
                          html.alias("html"))
    digests = cut_lineage(hashed.drop("html"))
    shared = cut_lineage(digests.filter(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1"))
    copies = cut_lineage(attach_groups(digests, shared, "digest", "copies").filter("NOT original <=> page_id").select(
        "page_id", "url", "digest", "bytes", "original"))
    maybe, alone = may_match(hashed, copies, ["page_id", "digest"])
    gone = copies.select(F.col("page_id").alias("copy"), F.col("digest").alias("copied")).distinct()
    kept = maybe.join(gone, F.col("page_id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copied")), "left_anti")
    return alone.unionByName(kept).unionByName(copies, allowMissingColumns=True)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files to the new folder ``path``.

    A null html is an empty payload, a null url an empty one. Line breaks in a
    url are percent-encoded.
    """
    def line(name, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("original").isNotNull()
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                        F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                        F.lit(">"))),
        line("WARC-Date", F.lit(CAPTURED)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE}"), F.col("original").cast("string"), F.lit(">")))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(response).cast("string")), F.lit("\r\n"), response)
    (with_originals(pages).select(record.alias("value")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str) -> str:
    """Key that sorts URLs by domain from the right, then path: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def read_records(pieces):
    """(headers, block) of each record of a WARC file, which comes as an iterable of its bytes in pieces.

    Line breaks behind the last record are allowed.
    """
    pieces, buffer = iter(pieces), bytearray()

    def take(size):
        """The next ``size`` bytes, or fewer at the end of the file."""
        while len(buffer) < size and (piece := next(pieces, None)) is not None:
            buffer.extend(piece)
        taken = bytes(buffer[:size])
        del buffer[:size]
        return taken

    def take_headers():
        searched = 0
        while (end := buffer.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(buffer) - 3)
            if (piece := next(pieces, None)) is None:
                return take(len(buffer))
            buffer.extend(piece)
        return take(end + 4)

    while (head := take_headers().decode()).strip():
        headers = {name.lower(): value for name, _, value in (line.partition(": ") for line in head.split("\r\n")[1:])}
        block = take(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]) or take(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def _capture(archive: str, number: int, headers: dict, block: bytes) -> dict:
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    if headers["warc-type"] == "response" and hashlib.sha256(block.partition(b"\r\n\r\n")[2]).hexdigest() != digest:
        raise ValueError(f"damaged record {headers['warc-record-id']} in {archive}")
    url = headers["warc-target-uri"]
    return {"archive": archive, "record": number, "url_key": url_key(url), "captured_at": headers["warc-date"],
            "page_id": _page(headers["warc-record-id"]), "url": url, "record_type": headers["warc-type"],
            "payload_bytes": int(headers["x-payload-length"]), "payload_digest": digest,
            "refers_to": _page(headers.get("warc-refers-to"))}


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; the payload of each response is checked against its digest.

    A compressed file is read by one task from start to end, in pieces between
    blank lines. At most one record is held at a time.
    """
    def captures(batches):
        pieces = (piece for batch in batches for piece in zip(*[c.to_pylist() for c in batch.columns]))
        found = (_capture(archive, number, *record) for archive, content in groupby(pieces, lambda piece: piece[0])
                 for number, record in enumerate(read_records(text + RECORD_END.encode() for _, text in content)))
        while run := list(islice(found, SENT_ROWS)):
            yield pa.RecordBatch.from_pylist(run, pa.schema(FIELDS))

    files = spark.read.option("lineSep", RECORD_END).option("pathGlobFilter", "*.gz").text(path)
    return files.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(captures, CAPTURE)


def merge_runs(runs: list):
    """Merge sorted iterables with a loser tree, holding one item of each.

    Each inner node remembers the run that lost there, so the next item after a
    winner is found by playing only the matches on its way to the root.
    """
    runs, k = [iter(run) for run in runs], len(runs)
    ended = object()
    heads = [next(run, ended) for run in runs]

    def before(a, b):
        """Whether the next item of run ``a`` comes first; a run that has ended comes last."""
        if heads[a] is ended or heads[b] is ended:
            return heads[a] is not ended
        return heads[a] <= heads[b]

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] is not ended:
        yield heads[best]
        heads[best] = next(runs[best], ended)
        node = (best + k) // 2
        while node:
            if not before(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """``captures`` in order of URL key, time and page over the whole result.

    A range of the order holds a slice of each archive's run; a URL with very
    many captures spreads over several ranges. ``captures`` is read more than
    once and should be materialised.
    """
    order = ["url_key", "captured_at", "page_id", "archive", "record"]

    def keys(table, start, end):
        """Sortable keys of one run, with the row's place in ``table`` at the end."""
        for first in range(start, end, RUN_ROWS):
            part = table.slice(first, min(RUN_ROWS, end - first))
            for row, key in enumerate(zip(*[part[c].to_pylist() for c in order]), first):
                yield key[0], key[1], key[2] is not None, key[2] or 0, *key[3:], row

    def merge(batches):
        with tempfile.NamedTemporaryFile() as spilled:
            starts, last, rows = [], None, 0
            with pa.ipc.new_file(spilled.name, pa.schema(FIELDS)) as out:
                for batch in batches:
                    out.write_batch(pa.RecordBatch.from_arrays(batch.columns, schema=pa.schema(FIELDS)))
                    for archive in batch["archive"].to_pylist():
                        if archive != last:
                            starts.append(rows)
                        last, rows = archive, rows + 1
            with pa.memory_map(spilled.name) as stored:
                table = pa.ipc.open_file(stored).read_all()
                merged = merge_runs([keys(table, *run) for run in zip(starts, [*starts[1:], rows])])
                while places := [key[-1] for key in islice(merged, SENT_ROWS)]:
                    yield from table.take(pa.array(places, pa.int64())).to_batches()

    partitions = max(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), captures.count() // RANGE_ROWS + 1)
    return (captures.repartitionByRange(partitions, *order).sortWithinPartitions("archive", *order[:3], "record")
            .mapInArrow(merge, CAPTURE))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages table as WARC archives and return the capture of every page, read back from them."""
    path = new_output_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return capture_histories(cut_lineage(read_captures(spark, path))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
