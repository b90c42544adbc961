"""Read text members from zip archives.

Decompression is the only non-splittable step, so it is the only one done in Python: each member is
streamed out in small, line-aligned blocks. The blocks are then repartitioned across the cluster, so
even a very large archive is split into lines and parsed in parallel. Files are read once using
range reads, so no task holds a whole file in memory. A checksum mismatch is only detected at the
end of a member, so blocks already emitted for that archive are removed with an anti join.
"""

import heapq
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO, NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.operators.lookup import lookup, measured
from reelscore.session import get_shuffle_partitions
from reelscore.sources.folders import glob_statuses, resolve_physical_uri
from reelscore.sources.ranged import StorageError, is_reachable, open_ranged
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import create_local_df, read_table

# Members expected in an export archive.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
EXPORT_MEMBERS = (RATINGS_MEMBER, MOVIES_MEMBER)

ZIP_GLOB = "*.[zZ][iI][pP]"
# Opening a file takes about as long as decompressing this many bytes.
OPEN_COST_BYTES = 256 * 1024
BLOCK_BYTES = 64 * 1024
BLOCKS_PER_BATCH = 256
BLOCK_SCHEMA = (
    "archive_id bigint, file_name string, reason string, detail string, "
    "member string, first_line_no bigint, text string"
)
# All exceptions that `zipfile` raises for corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _FileInfo(NamedTuple):
    path: str
    uri: str
    length: int


@dataclass(frozen=True)
class UnpackedArchives:
    """Decompressed text blocks and error records for a set of archives."""

    blocks: DataFrame

    def lines(self, complete_only: bool = False) -> DataFrame:
        """Return `(archive_id, member, line_no, line)`, optionally skipping incomplete archives."""
        excluded = (
            self.faults()
            if complete_only
            else self.faults().where("reason = 'unreadable'")
        )
        blocks = self.blocks.where("reason IS NULL")
        excluded_ids = measured(excluded.select("archive_id"))
        lines = lookup(blocks, excluded_ids, "archive_id", "left_anti").select(
            "archive_id",
            "member",
            "first_line_no",
            F.posexplode(F.split("text", "\n")).alias("offset", "line"),
        )
        return lines.selectExpr(
            "archive_id", "member", "first_line_no + offset AS line_no", "line"
        )

    def faults(self) -> DataFrame:
        """Return one row per invalid archive: `empty`, `unreadable` or `missing_member`."""
        errors = self.blocks.where("reason IS NOT NULL")
        return errors.select("archive_id", "file_name", "reason", "detail")


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row with the `uri` of each `.zip` file, regardless of name, size or letter case.

    `archive_id` is a hash of the path. Files are balanced across partitions by size. Paths behind a
    mount table are resolved to the underlying file system. If only Spark can read the file system,
    the rows contain `zip_bytes` instead. Spark's `binaryFile` source does not support files over
    2 GB or names starting with `_` or `.`, so in that case such a file fails the job.
    """
    files = _list_zip_files(spark, folder)
    if not _supports_range_reads(files):
        files = [
            file._replace(uri=resolve_physical_uri(spark, file.path)) for file in files
        ]
    files_df = (
        _partition_by_size(spark, files)
        if _supports_range_reads(files)
        else _read_binary_files(spark, folder, files)
    )
    id_columns = {
        "archive_id": F.xxhash64("path"),
        "file_name": F.substring_index("path", "/", -1),
    }
    return files_df.withColumns(id_columns).drop("path")


def _supports_range_reads(files: Sequence[_FileInfo]) -> bool:
    """Return whether every file system holding these files supports range reads."""
    sample_uris = {urlsplit(file.uri)[:2]: file.uri for file in files}
    return all(map(is_reachable, sample_uris.values()))


def _partition_by_size(spark: SparkSession, files: Sequence[_FileInfo]) -> DataFrame:
    """Return `(path, uri)`, assigning each file, largest first, to the least-loaded partition."""
    n_tasks = max(min(len(files), get_shuffle_partitions(spark)), 1)
    load_heap = [(0, task) for task in range(n_tasks)]
    rows = []
    for file in sorted(files, key=lambda file: -file.length):
        load, task = load_heap[0]
        heapq.heapreplace(load_heap, (load + file.length + OPEN_COST_BYTES, task))
        rows.append((file.path, file.uri, task))
    assignments_df = create_local_df(spark, rows, "path string, uri string, task int")
    return assignments_df.repartitionById(n_tasks, "task").drop("task")


def _read_binary_files(
    spark: SparkSession, folder: str, files: Sequence[_FileInfo]
) -> DataFrame:
    """Return `(path, zip_bytes)` for all files, using Spark's `binaryFile` source."""
    for file in files:
        if file.length and file.path.rpartition("/")[2][0] in "_.":
            raise StorageError(
                f"only Spark can read {folder}, and it would pass over {file.path}"
            )
    binary_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", ZIP_GLOB).load(folder)
    )
    empty_files = [(file.path, None) for file in files if not file.length]
    empty_files_df = create_local_df(
        spark, empty_files, "path string, zip_bytes binary"
    )
    return empty_files_df.union(binary_df.where("length > 0").select("path", "content"))


def _list_zip_files(spark: SparkSession, folder: str) -> list[_FileInfo]:
    """List the zip files matching or under a glob, including `key=value` partition directories."""
    matches, statuses = [], glob_statuses(spark, folder)
    if not statuses:
        raise FileNotFoundError(f"nothing matches {folder}")
    while statuses:
        matches += [
            status
            for status in statuses
            if status.getPath().getName().lower().endswith(".zip")
        ]
        matches += glob_statuses(spark, f"{folder}/{ZIP_GLOB}")
        folder += "/*=*"
        statuses = [
            status for status in glob_statuses(spark, folder) if status.isDirectory()
        ]
    files = (
        (status.getPath(), status.getLen()) for status in matches if status.isFile()
    )
    return [
        _FileInfo(path.toString(), path.toUri().toASCIIString(), size)
        for path, size in files
    ]


def open_archives(spark: SparkSession, data_dir: str, folder: str | None) -> DataFrame:
    """Read the zip files in `folder` if given, otherwise the `rating_archives` table."""
    if folder:
        return read_zip_folder(spark, folder)
    return read_table(spark, data_dir, "rating_archives")


def unpack_archives(
    archives: DataFrame, members: Sequence[str] = EXPORT_MEMBERS
) -> UnpackedArchives:
    """Decompress the named members, regardless of their directory within the archive.

    Each row of `archives` has an `archive_id`, a `file_name` and either a `uri` or `zip_bytes`.
    """
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            {"archive_id": archive_id.as_py(), "file_name": file_name.as_py(), **record}
            for batch in batches
            for archive_id, file_name, source in zip(*batch.columns)
            for record in iter_archive_records(source.as_py(), members)
        )
        while chunk := list(islice(records, BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    source_column = "uri" if "uri" in archives.columns else "zip_bytes"
    blocks = archives.select("archive_id", "file_name", source_column).mapInArrow(
        unpack, schema
    )
    return UnpackedArchives(
        materialize(blocks.repartition("archive_id", "first_line_no"))
    )


def iter_archive_records(
    source: str | bytes | None, members: Sequence[str]
) -> Iterator[dict]:
    """Yield the text blocks of an archive (a URI or bytes), then an error record if it is invalid.

    Storage failures are raised rather than recorded as archive errors, so Spark retries the task.
    """
    with open_ranged(source) if isinstance(source, str) else io.BytesIO(source) as file:
        yield from _iter_file_records(file, members)


def _iter_file_records(file: BinaryIO, members: Sequence[str]) -> Iterator[dict]:
    if not file.seek(0, io.SEEK_END):
        yield {"reason": "empty"}
        return
    try:
        archive = zipfile.ZipFile(file)
        entries = [
            entry for entry in archive.infolist() if _member_name(entry) in members
        ]
        for entry in entries:
            for line_no, text in _iter_text_blocks(archive, entry):
                yield {
                    "member": _member_name(entry),
                    "first_line_no": line_no,
                    "text": text,
                }
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield {"reason": "unreadable", "detail": str(error)}
        return
    if missing := sorted(set(members) - {_member_name(entry) for entry in entries}):
        yield {"reason": "missing_member", "detail": ", ".join(missing)}


def _member_name(entry: zipfile.ZipInfo) -> str:
    return entry.filename.rpartition("/")[2]


def _iter_text_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[tuple[int, str]]:
    """Yield `(first_line_no, text)` for each block of complete, LF-separated lines."""
    line_no = 1
    with archive.open(entry) as stream:
        while block := stream.read(BLOCK_BYTES) + stream.readline():
            text = block.decode(errors="replace").replace("\r\n", "\n")
            yield line_no, text.removesuffix("\n")
            line_no += text.count("\n")
