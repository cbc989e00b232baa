"""Write web pages to WARC archives and read them back, one task per archive."""

import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floorpulse.llm.texts import sanitize_text
from floorpulse.llm.warc_format import (
    GZIP_WBITS,
    Record,
    build_gzip_member,
    format_sha1_digest,
    read_records,
)
from floorpulse.operators.groups import register_module_by_value
from floorpulse.operators.joins import lookup_join
from floorpulse.storage.scratch import materialize

register_module_by_value(__name__)

MIN_REVISIT_BYTES = 1000
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    level: int = 6,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `*.warc.gz` files in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the highest page_id is written as a response
    record and the rest as revisit records. A null page_id sorts lowest. Rows tied for highest are all
    written as responses with the same record id. Null html becomes an empty payload, the header for a
    null url or page_id is omitted, and spaces and control characters in a url are percent-encoded.
    Other columns are ignored. Pages are never truncated, and empty input produces a directory with no records.
    """
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    duplicates = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records = lookup_join(payloads, materialize(duplicates), ["digest"], "left").select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        "digest",
        length("payload").alias("payload_bytes"),
        when(~is_revisit, col("payload")).alias("payload"),
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    lines = records.mapInArrow(
        partial(_serialize_as_lines, date=date, level=level), "line binary"
    )
    # Use the text writer because it preserves raw bytes, supports any file system and commits each task once.
    lines.select(col("line").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    _rename_to_warc(pages.sparkSession, path)


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, streamed: bool = False
) -> DataFrame:
    """Read the `*.warc.gz` files under `path` into one row per record, verifying digests.

    The columns are `archive`, `offset`, `headers` (lowercase names), `payload`, `payload_bytes`,
    `payload_digest` (hex SHA-1), `error`, `record_type`, `url` and `page_id`. Corrupt records have an `error`
    and, like revisits, a null payload. With `payloads=False`, payloads are omitted but keep their sizes and digests.

    By default, each task loads a whole compressed archive into memory. With `streamed=True`, tasks open archives
    through Arrow's file systems instead and read one record at a time, which suits very large archives.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(path)
    files = files.select("path") if streamed else files.select("path", "content")
    records = files.mapInArrow(
        partial(_read_files, payloads=payloads), from_arrow_schema(RECORD_SCHEMA)
    )
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the referenced response, and add that response's page_id as `refers_to`.

    Sets `error` on a revisit if no valid response matches the record id and digest it references.
    """
    records = materialize(records)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    payload_cols = ["payload", "payload_bytes", "payload_digest"]

    def build_join_key(id_header: str) -> Column:
        return concat(
            headers[id_header], coalesce(headers["warc-payload-digest"], lit(""))
        )

    responses = (
        records.where(col("payload_digest").isNotNull())
        .groupBy(build_join_key("warc-record-id").alias("link"))
        .agg(first(struct("page_id", *payload_cols)).alias("response"))
    )
    response = col("response")
    revisits = records.where(is_revisit).withColumn(
        "link", build_join_key("warc-refers-to")
    )
    resolved = lookup_join(revisits, responses, ["link"], "left").withColumns(
        {
            **{name: response[name] for name in payload_cols},
            "error": coalesce(
                "error", when(response.isNull(), "the revisited response is missing")
            ),
            "refers_to": response["page_id"],
        }
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True))
    return non_revisits.unionByName(
        resolved.drop("link", "response"), allowMissingColumns=True
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name_hash = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_as_lines(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Yield gzip members without their trailing zero byte, which the writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of 16 MiB
    or more, so an empty member, which gzip readers skip, is appended to supply the zero.
    """
    empty_member = zlib.compress(b"", level, GZIP_WBITS)
    for batch in batches:
        members = (_build_page_member(page, date, level) for page in batch.to_pylist())
        lines = [
            (member + empty_member if member[-1] else member)[:-1] for member in members
        ]
        yield pa.record_batch([pa.array(lines, pa.binary())], names=["line"])


def _build_page_member(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if is_revisit
            else None
        ),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["digest"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    return build_gzip_member(
        headers, http_header.encode() + (page["payload"] or b""), level
    )


def _rename_to_warc(spark: SparkSession, path: str) -> None:
    """Rename the text writer's `.txt` output files to `.warc.gz`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    directory = hadoop_path(path)
    fs = directory.getFileSystem(spark._jsc.hadoopConfiguration())
    for name in [status.getPath().getName() for status in fs.listStatus(directory)]:
        if name.endswith(".txt"):
            archive_path = hadoop_path(
                directory, name.removesuffix(".txt") + ".warc.gz"
            )
            if not fs.rename(hadoop_path(directory, name), archive_path):
                raise OSError(f"could not rename {name} in {path}")


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path, record in _iter_file_records(batches):
        row = {
            "archive": path,
            **record._asdict(),
            "payload": record.payload if payloads else None,
        }
        if record.payload is not None:
            row |= {
                "payload_bytes": len(record.payload),
                "payload_digest": sha1(record.payload).hexdigest(),
            }
        rows.append(row)
        batch_bytes += (
            len(path)
            + sum(map(len, record.headers.values()))
            + len(record.payload or b"")
        )
        if batch_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_file_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Record]]:
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                archive = io.BytesIO(batch["content"][index].as_py())
            else:
                fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
                archive = io.BufferedReader(fs.open_input_file(fs_path), BATCH_BYTES)
            with archive:
                for record in read_records(archive):
                    yield path, record
