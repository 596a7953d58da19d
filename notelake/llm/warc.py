"""Write pages to WARC archives and read them back, recovering valid records from corrupt files.

Tasks stream the files one record at a time, on any filesystem that Arrow supports.
"""

import io
import logging
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notelake.llm.warc_records import (
    GZIP_WBITS,
    Gap,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from notelake.scratch import staged
from notelake.shipping import ship_package
from notelake.sources.folders import Folder

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
CONTENT_LENGTH_PATTERN = r"(?im)^content-length: *(\d+)"
GZIP_LEVEL = 3
BATCH_BYTES = 8 << 20
SCAN_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

log = logging.getLogger(__name__)


def _encode_uri(url: bytes | None) -> str:
    return quote(url or b"about:blank", safe=punctuation)


def _build_gzip_member(page: dict, record_key: str, date: str) -> bytes:
    """Serialize a page as a gzip member. Revisit records keep the HTTP headers but omit the payload."""
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    record = serialize_record(
        fields, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _write_files(records: DataFrame, target: Folder, date: str) -> None:
    """Write one file per partition, renaming it once complete so that task retries are idempotent."""
    filesystem, root = target.for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        if (first_page := next(pages, None)) is None:
            return
        task = TaskContext.get()
        name = f"part-{task.partitionId():06}.warc.gz"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        path = f"{root}/{name}"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            archive.write(_build_gzip_member(first_page, f"{path}@{date}#0", date))
            for index, page in enumerate(pages, 1):
                archive.write(_build_gzip_member(page, f"{path}@{date}#{index}", date))
        filesystem.move(temp_path, path)
        yield pa.record_batch({"path": [path]})

    records.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new or empty folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records that refer to it. Rows that share that
    id are all responses, and null ids sort last. Null html is written as an empty payload, a missing
    url as `about:blank`, and characters not allowed in a URI are percent-encoded. Other columns are
    ignored. The `_SUCCESS` marker is written last and is the only output for empty input.
    """
    ship_package(pages.sparkSession)
    target = Folder(pages.sparkSession, folder)
    if target.names() or target.has("_SUCCESS"):
        raise FileExistsError(f"{folder} is not empty")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    payloads_df = pages.select("page_id", F.col("url").cast("binary"), payload)
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals_df = (
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")),
        )
        .filter(F.col("n") > 1)
        .toDF("digest", "n", "first")
        .select("digest", F.struct("first.page_id", "first.url").alias("first"))
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    )
    with staged(originals_df) as staged_originals_df:
        records = payloads_df.join(staged_originals_df, "digest", "left")
        records = records.select(
            "page_id", "url", "payload", original.alias("original")
        )
        _write_files(records, target, date)
    target.create_text("_SUCCESS")


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Read all valid records and quarantined gaps from a folder's `.warc` and `.warc.gz` files.

    Every row has the file `path` and its byte `offset` and `length` in that file. A gap (a skipped
    byte range) has a `fault` and is also logged. A valid record has a null `fault`, plus
    `record_type`, `url`, `payload`, `payload_digest` without the algorithm prefix, and all header
    `fields` keyed by lowercase name. Records from `write_archives` also have `page_id` and
    `refers_to`. For a revisit record, the digest and `payload_bytes` describe the original payload.

    A record is valid if its gzip checksum, header, length and digests all pass validation. One that
    decompresses to more than `max_record_bytes` is also a gap. Empty files and folders yield no rows.
    """
    ship_package(spark)
    source = Folder(spark, folder)
    filesystem, root = source.for_tasks()

    def read_file(name: str) -> Iterator[pa.RecordBatch]:
        path = f"{root}/{name}"
        rows = []
        buffered_bytes = 0
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as archive:
            for entry in recover_records(archive, max_record_bytes):
                if isinstance(entry, Gap):
                    log.warning("%s: set aside at byte %d, %d bytes: %s", path, *entry)
                rows.append({"path": path, **entry._asdict()})
                buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SCAN_RESULT_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, SCAN_RESULT_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from read_file(name)

    files = spark.read.format("binaryFile").load(
        source.path, pathGlobFilter="*.{warc,warc.gz}"
    )
    file_names = files.select(F.substring_index("path", "/", -1).alias("name"))
    get_field = F.col("fields").getItem
    content_length = F.regexp_extract(
        F.col("http_head").cast("string"), CONTENT_LENGTH_PATTERN, 1
    )
    is_revisit = get_field("warc-type") == "revisit"
    return file_names.mapInArrow(
        read_partition, from_arrow_schema(SCAN_RESULT_SCHEMA)
    ).withColumns(
        {
            "record_type": get_field("warc-type"),
            "url": get_field("warc-target-uri"),
            "page_id": get_field("page-id").try_cast("long"),
            "refers_to": get_field("refers-to-page-id").try_cast("long"),
            "payload_digest": F.substring_index(
                get_field("warc-payload-digest"), ":", -1
            ),
            "payload_bytes": F.when(
                is_revisit, content_length.try_cast("long")
            ).otherwise(F.length("payload")),
        }
    )
