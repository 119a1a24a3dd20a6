"""Writing pages to WARC archives, and reading them back.

Records are sorted by page and dealt to shards of about equal size, whose limits depend on
the pages alone. Payloads move once, to their shard; which of them are copies is found from
digests, and small marks carry it there. A shard's records are compressed one by one and put into files that end
at a given compressed size. Spark writes the files below a temporary name and commits
them; only then they get their archive names and the manifest that lists them, so an
interrupted run leaves no archive that looks complete. The same pages give the same files.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.corpus import table
from reelbook.session import run_dir

FILE_BYTES = 8 << 20  # compressed; one file is held in memory while it is built
SHARD_BYTES = 16 << 20  # of html
LEAST_SHARED = 100  # shorter payloads are always stored in full
MOST_SHARDS = 50_000  # beyond, shards grow instead
SAMPLES_PER_SHARD = 20
# A gzip member of no bytes ends each file. Its last byte, zero, is the line end that the
# text writer adds.
_CLOSING = gzip.compress(b"", mtime=0)[:-1]


def _record(page_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record with regenerated headers and digests."""
    name = lambda i: f"<urn:page:{'none' if i is None else i}>"
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload) + (b"" if revisit else payload)
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
               f"WARC-Record-ID: {name(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
               f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
               f"WARC-Payload-Digest: sha256:{digest}",
               f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {name(refers_to)}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _revisits(rows: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of the pages that have another page's payload."""
    large = rows.filter((F.col("size") >= LEAST_SHARED) & F.col("page_id").isNotNull()).select("page_id", "digest")
    shared = (large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .filter(F.col("refers_to") != F.col("last")).drop("last"))
    return large.join(shared, "digest").filter(F.col("page_id") != F.col("refers_to"))


def _limits(pages: DataFrame, shard_bytes: int) -> list[float]:
    """Smallest page_id of every shard but the first.

    They come from pages chosen by a hash of their id, about 20 for each shard, so they are
    the same in every run and fit ids that lie close together or far apart.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    sizes = pages.filter("page_id IS NOT NULL").select("page_id", size.alias("bytes"))
    count, total = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    shards = min(MOST_SHARDS, total // shard_bytes + 1)
    every = count // (SAMPLES_PER_SHARD * shards) + 1
    chosen = (sizes.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
              .toPandas().sort_values(["page_id", "bytes"]))
    before = chosen["bytes"].cumsum() - chosen["bytes"]
    firsts = chosen.groupby(before * shards // max(1, chosen["bytes"].sum()))["page_id"].min()
    return sorted(set(firsts.iloc[1:].astype(float)))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
                   shard_bytes: int = SHARD_BYTES) -> str:
    """Writes one record per page below ``folder`` and returns the manifest's path.

    Null html is an empty payload. Of pages with equal payloads of at least 100 bytes the
    smallest page_id is a response and the others revisit it; rows that share that page_id
    are all responses, and so are pages without an id among themselves.
    """
    limits = _limits(pages, shard_bytes)

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        marked, first_of = None, {}  # the page that marks were last read for, and what they say
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.payload is None:
                    if row.page_id != marked:
                        marked, first_of = row.page_id, {}
                    first_of[row.digest] = row.refers_to
                    continue
                refers_to = first_of.get(row.digest) if row.page_id == marked else None
                part = _record(row.page_id, row.url, row.payload, row.digest, refers_to)
                if parts and size + len(part) > file_bytes:
                    yield pd.DataFrame({"file": [b"".join([*parts, _CLOSING])]})
                    parts, size = [], 0
                parts.append(part)
                size += len(part)
        if parts:
            yield pd.DataFrame({"file": [b"".join([*parts, _CLOSING])]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload"), F.length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    both = rows.drop("size").unionByName(_revisits(rows), allowMissingColumns=True)
    splits = [-math.inf, *(limits or [0.0]), math.inf]  # the shard after the last is for pages without an id
    shards = Bucketizer(splits=splits, inputCol="page_id", outputCol="shard", handleInvalid="keep")
    ordered = (shards.transform(both).repartitionById(len(splits), F.col("shard").cast("int"))
               .sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "url", "digest")
               .select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")))
    (ordered.mapInPandas(files, "file binary").select(F.col("file").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(f"{folder}/writing"))
    return _commit(pages.sparkSession, folder)


def _commit(spark: SparkSession, folder: str) -> str:
    """Gives the written files their archive names and lists them in the manifest."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = []
    for status in system.listStatus(path(f"{folder}/writing")):
        found = re.match(r"part-(\d+)-.*-c(\d+)\.txt$", status.getPath().getName())
        if found and status.getLen():
            name = f"pages-{found[1]}-{found[2]}.warc.gz"
            if not system.rename(status.getPath(), path(f"{folder}/{name}")):
                raise OSError(f"cannot name {folder}/{name}")
            listed.append({"file": name, "bytes": status.getLen()})
    manifest = f"{folder}/manifest.json"
    out = system.create(path(f"{manifest}.writing"), False)
    out.write(bytearray("".join(json.dumps(x) + "\n" for x in sorted(listed, key=lambda x: x["file"])), "utf-8"))
    out.close()
    if not system.rename(path(f"{manifest}.writing"), path(manifest)):
        raise OSError(f"cannot name {manifest}")
    return manifest


def _members(data: bytes) -> Iterator[bytes]:
    view = memoryview(data)
    while len(view):
        reader = zlib.decompressobj(31)
        record = reader.decompress(view)
        view = view[len(view) - len(reader.unused_data):]
        if record:
            yield record


def read_archives(spark: SparkSession, manifest: str) -> DataFrame:
    """Per record of the archives that ``manifest`` lists: page_id, url, html, payload_bytes,
    payload_digest, record_type and refers_to. Revisits have no html. A record whose bytes
    don't match their digest stops the run."""
    folder = manifest.rsplit("/", 1)[0]
    listed = spark.read.schema("file string, bytes long").json(manifest).select("file")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
             .withColumn("file", F.element_at(F.split("path", "/"), -1)).join(listed, "file", "left_semi"))

    def page(name: str | None):
        found = re.match(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in _members(content):
                    head, block = record[:-4].split(b"\r\n\r\n", 1)
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    http, payload = block.split(b"\r\n\r\n", 1)
                    if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    full = fields["WARC-Type"] == "response"
                    rows.append((page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                                 payload.decode() if full else None, int(http.rsplit(b": ", 1)[1]),
                                 fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 fields["WARC-Type"], page(fields.get("WARC-Refers-To"))))
                out = pd.DataFrame(rows, columns=["page_id", "url", "html", "payload_bytes",
                                                  "payload_digest", "record_type", "refers_to"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return files.select("content").mapInPandas(
        run, "page_id long, url string, html string, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long")


def query_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = write_archives(table(spark, tables_dir, "pages"), run_dir(spark, "archives"))
    return read_archives(spark, manifest).drop("url", "html")
