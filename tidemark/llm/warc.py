"""WARC archives: a deterministic sharded writer, and a reader.

Records are sorted by id over all shards. A shard rolls to a new file by
compressed size. Each record gets fresh headers and digests; of records with
equal payloads only one holds it, the others are revisits. A file is written
under a temporary name and then renamed. The manifest, written last, names the
files that count, so a lost or repeated task leaves nothing half-written behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_ID = "urn:record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, bytes long, sha1 string"
_RECORDS = ("record_id long, url string, payload string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the path in it."""
    if re.match(r"file:/(?!/)", folder):
        folder = "file://" + folder[len("file:") :]
    return fs.FileSystem.from_uri(folder)


def _record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\r\n]", " ", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{'' if key is None else key}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _sharded(rows: DataFrame, shards: int) -> DataFrame:
    """Rows in ranges of keys of about equal numbers, one to a partition; rows without a key are spread over all.

    The bounds come from about 100 keys a shard, chosen by their hash: equal rows always get equal bounds.
    """
    keys = rows.filter("key is not null").select("key")
    share = min(1.0, 100 * shards / max(keys.count(), 1))
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 40))
    chosen = np.sort(keys.filter(place < share * (1 << 40)).distinct().toPandas()["key"].to_numpy(np.int64))
    bounds = chosen[np.arange(1, shards) * len(chosen) // shards] if len(chosen) else chosen

    @F.arrow_udf("int")
    def shard(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    spread = F.pmod(F.xxhash64("digest", "url"), F.lit(shards)).cast("int")
    return rows.withColumn("shard", shard(F.coalesce("key", F.lit(0)))).withColumn(
        "shard", F.when(F.col("key").isNull(), spread).otherwise(F.col("shard"))).repartitionById(shards, "shard").drop("shard")


def write(pages: DataFrame, folder: str, roll_bytes: int = 64 << 20, revisit_from: int = 0,
          date: str = "1970-01-01T00:00:00Z", key: str = "page_id", shards: int | None = None) -> None:
    """Write pages (key, url, payload) to files in a new folder, which all executors can reach.

    Of equal payloads of at least revisit_from bytes, the record with the largest
    key is a response, and the others revisit it. A null payload counts as
    empty. A record without a key is always a response. Every record carries the
    given date, so that equal input gives equal files, as long as shards (the session's
    number of shuffle partitions, if not given) is the same.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), "url", F.coalesce("payload", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    slim = rows.filter(F.col("key").isNotNull() & (F.length("payload") >= revisit_from)).select("key", "digest")
    shared = slim.groupBy("digest").agg(F.max("key").alias("refers_to"), F.min("key").alias("least"))
    shared = shared.filter("least < refers_to").drop("least")
    revisits = slim.distinct().join(shared, "digest").filter("key < refers_to")
    # A revisit's note sorts just before its record: one shuffle brings both together.
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).withColumn("note", F.lit(1)).unionByName(
        revisits.withColumn("note", F.lit(0)), allowMissingColumns=True)
    shards = shards or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = _sharded(both, shards).sortWithinPartitions("key", "note", "digest", "url")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _open_folder(folder)
        target.create_dir(root, recursive=True)
        shard, attempt, files = TaskContext.get().partitionId(), uuid.uuid4().hex, []
        stream, sha, size, records = None, None, 0, 0
        notes: dict[tuple[int, str], int] = {}

        def close() -> None:
            stream.close()
            name = f"shard-{shard:06d}-{len(files):05d}.warc.gz"
            target.move(f"{root}/.{attempt}.tmp", f"{root}/{name}")
            files.append((name, records, size, sha.hexdigest()))

        for batch in batches:
            for row in range(batch.num_rows):
                found = {c: batch.column(c)[row].as_py() for c in ("key", "digest", "note", "refers_to")}
                place = (found["key"], found["digest"])
                if not found["note"]:
                    if notes and next(iter(notes))[0] != found["key"]:
                        notes.clear()
                    notes[place] = found["refers_to"]
                    continue
                if stream is None:
                    stream, sha, size, records = target.open_output_stream(f"{root}/.{attempt}.tmp"), hashlib.sha1(), 0, 0
                packed = gzip.compress(_record(
                    found["key"], batch.column("url")[row].as_py(), batch.column("payload")[row].as_py(),
                    base64.b32encode(bytes.fromhex(found["digest"])).decode(), notes.get(place), date), 6, mtime=0)
                stream.write(packed)
                sha.update(packed)
                size, records = size + len(packed), records + 1
                if size >= roll_bytes:
                    close()
                    stream = None
        if stream is not None:
            close()
        columns = list(zip(*files)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["file", "records", "bytes", "sha1"])

    ordered.mapInArrow(store, _MANIFEST).write.parquet(f"{folder}/manifest")


def _read_file(source: fs.FileSystem, path: str) -> Iterator[tuple]:
    with source.open_input_stream(path, compression=None) as raw, gzip.open(io.BufferedReader(raw, 1 << 20)) as file:
        while line := file.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"{path}: no record starts where one should")
            headers = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            block = file.read(int(headers["content-length"]))
            file.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)[1])
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
            kind = headers["warc-type"]
            if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                raise ValueError(f"{path}: {headers['warc-record-id']} does not match its digest")
            own, other = (headers.get(h, "").strip("<>").removeprefix(_RECORD_ID) for h in ("warc-record-id", "warc-refers-to"))
            yield (int(own) if own else None, headers["warc-target-uri"] or None,
                   payload.decode() if kind == "response" else None, size, digest, kind, int(other) if other else None)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files in a folder's manifest, each response checked against its digest.

    Sizes and digests are of the whole payload, also for revisits, whose own
    payload is null. refers_to is null for responses.
    """
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = [field.split()[0] for field in _RECORDS.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in _read_file(source, f"{root}/{name}"):
                    rows.append(row)
                    size += row[3]
                    if size > 8 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(records, _RECORDS)
