"""Read and write WARC archives of web pages, one task per file.

Tasks stream the files through pyarrow's file systems (a shared mount, HDFS, S3, GCS or Azure), so
memory use depends on the largest record rather than the archive size.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.batches import SLICE_BYTES, slice_text_batches
from farelake.llm.expressions import null_to_empty
from farelake.llm.tables import DocumentLookup, deduplicate_by_id, materialise
from farelake.llm.warc_records import compress_record, iter_gzip_members, parse_records
from farelake.sources.paths import SUCCESS_MARKER, LakePath

SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps output columns of `read_archives` to the WARC header fields they come from.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "declared_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
    }
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    revisit_from_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 6,
) -> int:
    """Write (page_id, url, html) rows to WARC files in a new folder and return the record count.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the smallest page_id gets
    the response record and the rest get revisit records without a payload. Null html becomes an
    empty payload, a null url becomes `about:blank`, and invalid URI characters are percent-encoded.
    One row is written per integer page_id; rows without one are all written, but never referenced
    by a revisit. Other columns are ignored, and empty input produces a folder with no archives.

    Files get their final name only once complete, and a retried task overwrites its own file, so
    executor loss neither drops nor duplicates records. `_SUCCESS` marks the folder as complete.
    """
    folder = LakePath(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(folder.uri)
    normalised = pages.select(
        F.col("page_id").cast("long"), "url", null_to_empty("html").alias("text")
    )
    hashed_pages = deduplicate_by_id(normalised, "page_id").withColumn(
        "digest", F.sha2("text", 256)
    )
    large_by_digest = hashed_pages.where(
        F.octet_length("text") >= revisit_from_bytes
    ).groupBy("digest")
    originals = large_by_digest.agg(F.min("page_id").alias("original")).where(
        F.count("*") > 1
    )
    with_originals = DocumentLookup(originals, ["digest"], row_bytes=128).joined_to(
        hashed_pages, "left"
    )

    uri = folder.uri
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches)
        )
        members = (
            compress_record(*_build_page_record(page, warc_date), level)
            for page in page_rows
        )
        filename = f"part-{TaskContext.get().partitionId():05d}{SUFFIX}"
        yield pa.record_batch({"records": [_write_file(uri, filename, members)]})

    folder.make_folder()
    record_count = (
        with_originals.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    (folder / SUCCESS_MARKER).touch()
    return record_count or 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `.warc.gz` files under `path`, returning one row per record.

    `file`, `offset` and `length` locate the record's gzip member. `status` is `ok`, `bad_gzip`,
    `bad_header`, `bad_length` or `bad_digest`; corruption affects only the record it occurs in. The
    header columns record_type, record_id, refers_to_record, url, captured_at, declared_digest and
    page_id follow, and are null when absent. `payload` is the raw HTTP body, or the whole block
    for non-HTTP records, and is null for revisits and corrupt records.
    """
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files = spark.read.load(
        LakePath(spark, path).literal_glob, format="binaryFile", **options
    )
    records = files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def build_page_index(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) per archived page.

    Size and SHA-256 are computed from the payload as read. A revisit uses the payload of its
    response, whose page_id is `refers_to`. Both are null if that payload is corrupt or missing.
    """
    page_metadata = records.where(
        F.col("record_type").isin("response", "revisit")
    ).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    pages = materialise(page_metadata)
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = pages.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = pages.where(F.col("record_type") == "revisit").drop(*payload_columns)
    resolved_revisits = revisits.join(originals.distinct(), "refers_to_record", "left")
    page_index = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return page_index.select("page_id", *payload_columns, "record_type", "refers_to")


def _record_id(page_id: int | None, digest: str) -> str:
    if page_id is None:
        return f"<{uuid.uuid4().urn}>"
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _build_page_record(page: dict, warc_date: str) -> tuple[dict[str, str], bytes]:
    page_id = page["page_id"]
    digest = page["digest"]
    payload = page["text"].encode()
    is_revisit = page["original"] not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], digest)
    return fields, _HTTP_HEADER_TEMPLATE % len(payload) + (
        b"" if is_revisit else payload
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + location.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write_file(folder: str, filename: str, members: Iterator[bytes]) -> int:
    """Write the gzip members, if any, to a hidden temporary file, then rename it to `filename`."""
    first_member = next(members, None)
    if first_member is None:
        return 0
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for member in chain([first_member], members):
            stream.write(member)
            count += 1
    fs.move(temp_path, f"{path}/{filename}")
    return count


def _read_file_rows(uri: str) -> Iterator[tuple]:
    fs, path = _resolve_file_system(uri)
    with io.BufferedReader(fs.open_input_file(path), SLICE_BYTES) as stream:
        for member in iter_gzip_members(stream):
            for record in parse_records(member.content):
                fields = map(record.fields.get, _FIELD_COLUMNS.values())
                yield uri, member.offset, member.length, record.status, *fields, record.payload


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uris = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(map(_read_file_rows, uris)):
        rows.append(row)
        buffered_bytes += 512 + len(row[-1] or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
