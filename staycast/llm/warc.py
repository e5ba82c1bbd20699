"""Write, index and read web archives (WARC files).

Every record has a row in an index table with its ``file``, ``offset`` and ``length``, plus its ``url``,
``payload_digest`` and the other fields of ``warc_format.WarcRecord``. Select records with ordinary filters and joins
on that table. Only the selected byte ranges are then read, in order, with nearby ranges coalesced into one request.

Tasks open archives through Arrow, so they must be on HDFS, S3, GCS, Azure or a directory mounted on every node.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.llm import warc_format
from staycast.llm.key_filter import split_by_bloom_filter
from staycast.llm.tasks import Columns, map_partitions, stored, sanitize_text
from staycast.llm.warc_format import RESPONSE, REVISIT, WarcRecord
from staycast.sources.figures import create_dataframe
from staycast.sources.files import HadoopFileSystem
from staycast.sources.scratch import temp_scratch_dir

_LOCATION_COLUMNS = ("file", "offset", "length")
_INDEX_SCHEMA = (
    "file string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "date string, payload_digest string, refers_to string, error string"
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_TASK_BYTES = 128 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1 << 30,
    crawled_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the persisted index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id``
    (ties broken by ``url``) becomes a response, and the others become revisits that refer to it and have no payload.
    Only potential duplicates are shuffled, with one copy of each payload per task. A file rolls over after the
    record that brings it to ``max_file_bytes``.

    The index is committed last and lists the valid files; a failed task may leave orphan files behind.
    A null ``html`` becomes an empty payload, and long payloads are not truncated. Duplicate rows each get a record,
    a null id stays null, and a missing URL becomes ``about:blank``. Other columns are ignored. Empty input
    produces an empty index. Raises ``FileExistsError`` if ``output_dir`` exists.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(pages.sparkSession)
    if fs.exists(output_dir):
        raise FileExistsError(
            f"{output_dir} exists; archives are written into a new folder"
        )
    output_dir = fs.qualified(output_dir)
    fs.write_line(f"{output_dir}/_STARTED")
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(df: DataFrame) -> DataFrame:
        return map_partitions(
            df,
            lambda batches: _rows(
                _write_partition(batches, output_dir, date, max_file_bytes)
            ),
            _INDEX_SCHEMA,
        )

    payload = sanitize_text("html").cast("binary").alias("payload")
    captures = (
        pages.select(
            F.col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
        )
        .withColumns(
            {
                "payload_bytes": F.octet_length("payload"),
                "payload_digest": F.sha1("payload"),
            }
        )
        .withColumn(
            "content",
            F.when(
                F.col("payload_bytes") >= min_revisit_bytes, F.col("payload_digest")
            ),
        )
    )
    with temp_scratch_dir(spark) as scratch_dir:
        large_captures = captures.where(
            F.col("payload_bytes") >= min_revisit_bytes
        ).drop("payload", "payload_digest")
        candidates = stored(
            large_captures.withColumn("row", F.monotonically_increasing_id()),
            scratch_dir,
        )
        last_row = F.max(F.struct("page_id", "url", "row"))["row"].alias("last_row")
        duplicate_digests = stored(
            candidates.groupBy("content")
            .agg(last_row, F.count("*").alias("n"))
            .where("n > 1"),
            scratch_dir,
        )

        possible_duplicates, unique_captures = split_by_bloom_filter(
            captures, duplicate_digests, ["content"]
        )
        deduplicated = (
            possible_duplicates.groupBy("content")
            .agg(F.max(F.struct(*captures.columns)).alias("last"))
            .select("last.*")
        )
        responses = stored(
            write_records(unique_captures.unionByName(deduplicated).drop("content")),
            scratch_dir,
        )

        originals = responses.join(
            duplicate_digests, F.col("payload_digest") == F.col("content")
        ).select(
            "content",
            "last_row",
            F.col("record_id").alias("refers_to"),
            F.col("url").alias("original_url"),
        )
        revisits = candidates.join(stored(originals, scratch_dir), "content").where(
            "row != last_row"
        )
        index = responses.unionByName(
            write_records(revisits.withColumnRenamed("content", "payload_digest"))
        )
        index.write.parquet(f"{output_dir}/index")
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index from the output directory of a completed ``write_archives`` run."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index the ``.warc`` and ``.warc.gz`` files in a directory or glob, using one task per file.

    Callers should persist the result. A corrupt or truncated record and the rest of its file are reported as a
    single row with an ``error``.
    """
    listing = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    ).text(path)
    paths = [(unquote(uri),) for uri in sorted(listing.inputFiles())]
    archives = create_dataframe(spark, paths, "file string").repartition(
        max(len(paths), 1)
    )
    return map_partitions(
        archives, lambda batches: _rows(_index_partition(batches)), _INDEX_SCHEMA
    )


def plan_reads(
    index_rows: DataFrame, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Coalesce index rows into range reads: ``file``, ``start``, ``end`` and the distinct ``records`` in the range.

    A read skips at most ``max_gap`` bytes between two records, and its records start within a ``max_read``-byte span.
    This splits large files across tasks, and no task holds more than one read in memory at a time.
    """
    spark = index_rows.sparkSession
    n_bytes = index_rows.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    offset_window = Window.partitionBy("file", "stretch").orderBy("offset")
    end_offset = F.col("offset") + F.col("length")
    return (
        index_rows.select(
            *_LOCATION_COLUMNS, F.floor(F.col("offset") / max_read).alias("stretch")
        )
        .repartition(n_partitions, "file", "stretch")
        .distinct()
        .withColumn("gap", F.col("offset") - F.lag(end_offset).over(offset_window))
        .withColumn("read", F.count_if(F.col("gap") > max_gap).over(offset_window))
        .groupBy("file", "stretch", "read")
        .agg(
            F.min("offset").alias("start"),
            F.max(end_offset).alias("end"),
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .select("file", "start", "end", "records")
        .sortWithinPartitions("file", "start")
    )


def read_records(index_rows: DataFrame, max_gap: int = 64 << 10) -> DataFrame:
    """Read the distinct records referenced by ``index_rows``, returning the index columns and ``payload`` as archived.

    A revisit's payload is null. A corrupt record has only its location and an ``error``; other records are unaffected.
    """
    reads = plan_reads(index_rows, max_gap)
    return map_partitions(
        reads,
        lambda batches: _rows(_fetch_records(batches)),
        f"{_INDEX_SCHEMA}, payload binary",
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the responses and revisits in ``index_rows``, a subset of ``index``.

    A revisit resolves to the payload of a response with the same digest, or null if the index has none. That
    response is read once for all its revisits. Invalid UTF-8 bytes become replacement characters.
    """
    is_response = F.col("record_type") == RESPONSE
    digest_col = "payload_digest"
    revisits = index_rows.where(F.col("record_type") == REVISIT).select(
        "page_id", "url", digest_col
    )
    originals = index.where(is_response).join(
        revisits.select(digest_col).distinct(), digest_col
    )
    locations = stored(
        originals.groupBy(digest_col)
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
        .select("place.*")
    )
    resolved_revisits = revisits.join(
        read_records(locations).select(digest_col, "payload"), digest_col, "left"
    )
    html = F.make_valid_utf8(F.col("payload").cast("string")).alias("html")
    responses = read_records(index_rows.where(is_response))
    return responses.select("page_id", "url", html).unionByName(
        resolved_revisits.select("page_id", "url", html)
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], output_dir: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write a partition to WARC files and yield index entries. Unique file names keep task attempts from colliding."""
    captures = (capture for batch in batches for capture in batch.to_pylist())
    capture = next(captures, None)
    while capture:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with warc_format.create_archive(f"{output_dir}/{file_name}") as archive:
            offset = warcinfo_end = archive.write(
                warc_format.serialize_warcinfo(file_name, date)
            )
            while capture and (offset < max_file_bytes or offset == warcinfo_end):
                record = WarcRecord(
                    warc_format.new_record_id(),
                    REVISIT if "refers_to" in capture else RESPONSE,
                    capture["page_id"],
                    warc_format.encode_target_uri(capture["url"]),
                    date,
                    *map(capture.get, ("payload_digest", "refers_to", "payload")),
                )
                raw_record = warc_format.serialize_page(
                    record, capture["payload_bytes"], capture.get("original_url")
                )
                yield _build_index_entry(
                    f"{output_dir}/{file_name}",
                    offset,
                    len(raw_record),
                    record._replace(payload=None),
                )
                offset += archive.write(raw_record)
                capture = next(captures, None)


def _index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with warc_format.open_archive(file) as archive:
            offset, file_size = 0, archive.size()
            try:
                for raw_record in warc_format.iter_raw_records(
                    io.BufferedReader(archive, 1 << 18)
                ):
                    yield _build_index_entry(
                        file,
                        offset,
                        len(raw_record),
                        warc_format.unpack(raw_record)._replace(payload=None),
                    )
                    offset += len(raw_record)
            except warc_format.CORRUPT_RECORD_ERRORS as error:
                yield _build_index_entry(
                    file, offset, file_size - offset, WarcRecord(), error
                )


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for file, start, end, records in (
            [value.as_py() for value in row] for row in zip(*batch.columns)
        ):
            with warc_format.open_archive(file) as archive:
                content = archive.read_at(end - start, start)
            for offset, length in map(dict.values, records):
                rel_offset = offset - start
                try:
                    yield _build_index_entry(
                        file,
                        offset,
                        length,
                        warc_format.unpack(content[rel_offset : rel_offset + length]),
                    )
                except warc_format.CORRUPT_RECORD_ERRORS as error:
                    yield _build_index_entry(file, offset, length, WarcRecord(), error)


def _build_index_entry(
    file: str,
    offset: int,
    length: int,
    record: WarcRecord,
    error: Exception | None = None,
) -> dict:
    return {
        "file": file,
        "offset": offset,
        "length": length,
        **record._asdict(),
        "error": error and repr(error),
    }


def _rows(entries: Iterable[dict]) -> Iterator[Columns]:
    """Group entries into columnar batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for entry in entries:
        if buffered_bytes > _BATCH_BYTES:
            yield _entries_to_columns(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(entry)
        buffered_bytes += len(entry["payload"] or b"") + _ROW_BYTES
    if buffer:
        yield _entries_to_columns(buffer)


def _entries_to_columns(entries: list[dict]) -> Columns:
    return {name: [entry[name] for entry in entries] for name in entries[0]}
