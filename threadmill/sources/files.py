"""Read input files as ``(path, content)`` rows from a folder tree or a Parquet archive of files."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, when

from threadmill.filesystem import Folder, open_in_task
from threadmill.functions import text
from threadmill.functions.expressions import create_literal_df
from threadmill.scratch import materialize
from threadmill.sources.labels import LABELS_FILE
from threadmill.sources.tables import INPUT_SCHEMAS, ensure_min_partitions

FILE_SCHEMA = INPUT_SCHEMAS["export_files"]
INPUT_FORMATS = ("auto", "export", "text")

# Each note or conversation is one row, and a row must stay under 2 GB. An array of conversations can be any size.
MAX_FILE_BYTES = 1 << 30
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_FILE_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("content", pa.binary())])
_CHECKSUM_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "digest": pa.string()}
)
_ENTRIES_PER_BATCH = 10_000
_OPEN_COST_BYTES = 64 << 10
_HASH_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class FileListing:
    """A listing of input files and the number of ``tasks`` to read them with.

    ``files`` has the columns ``path`` (relative to ``root_uri``), ``size`` and ``modified_at``. ``top`` is the file
    name for a single-file listing, or empty for a folder tree. ``largest`` is an upper bound on file size in bytes.
    """

    files: DataFrame
    root_uri: str
    top: str
    tasks: int
    largest: int


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read files packed into a Parquet table, an efficient way to store millions of small files."""
    return ensure_min_partitions(spark.read.schema(FILE_SCHEMA).parquet(path))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` with its relative path, or ``root`` itself if it is a file."""
    return read_listed_files(list_tree(spark, root))


def list_tree(spark: SparkSession, root: str) -> FileListing:
    """Recursively list the files under ``root``, or ``root`` itself if it is a file.

    Spark's file sources skip empty and hidden files and hold the whole listing on the driver, so the tree is listed
    breadth-first on the executors instead.
    """
    folder = Folder(spark, root)
    cores = spark.sparkContext.defaultParallelism
    if not folder.exists():
        raise FileNotFoundError(f"The input {root} does not exist.")
    root_uri, file_name = folder.uri(), ""
    if folder.is_file():
        root_uri = posixpath.dirname(root_uri)
        file_name = posixpath.basename(folder.path)

    folders = create_literal_df(spark, [{"path": file_name}], "path string")
    files = None
    cost_bytes = 0
    max_size = 0
    while True:
        metrics = Observation()
        totals = count_if("is_folder").alias("folders"), F.sum(
            col("size") + _OPEN_COST_BYTES
        ).alias("work")
        entries = materialize(
            _list_folders(folders, root_uri).observe(
                metrics, *totals, F.max("size").alias("largest")
            )
        )
        new_files = entries.filter(~col("is_folder")).drop("is_folder")
        files = new_files if files is None else files.union(new_files)
        cost_bytes = cost_bytes + (metrics.get["work"] or 0)
        max_size = max(max_size, metrics.get["largest"] or 0)
        if not metrics.get["folders"]:
            return FileListing(
                files,
                root_uri,
                file_name,
                max(cores, cost_bytes // BYTES_PER_TASK),
                max_size,
            )
        folders = (
            entries.filter("is_folder")
            .select("path")
            .repartition(min(cores, metrics.get["folders"]), "path")
        )


def read_listed_files(listing: FileListing) -> DataFrame:
    """Read the listed files, hash-partitioned by path. Content is null if unreadable or over ``MAX_FILE_BYTES``."""
    return _read_contents(
        listing.files.select("path").repartition(listing.tasks, "path"),
        listing.root_uri,
    )


def select_parser(path: Column, input_format: str = "auto") -> Column:
    """Select ``labels``, ``export`` or ``text`` by file name. ``input_format`` overrides this for non-label files."""
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"The input format must be one of {INPUT_FORMATS}, not {input_format!r}."
        )
    labels = when(text.file_name(path) == LABELS_FILE, "labels")
    if input_format != "auto":
        return labels.otherwise(input_format)
    return labels.when(path.rlike(r"(?i)\.json\z"), "export").otherwise("text")


def describe_files(files: DataFrame) -> DataFrame:
    """Return the stem, parser, size and checksum of each file in an archive."""
    return _select_file_metadata(
        files, octet_length("content").cast("bigint"), text.sha256(col("content"))
    )


def describe_tree(listing: FileListing) -> DataFrame:
    """Like :func:`describe_files`, but for listed files of any size, which are streamed and hashed in blocks.

    Files that are missing or lack read permission get a null size and hash.
    """
    root_uri = listing.root_uri

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(root_uri)

        def hash_file(path: str) -> dict:
            try:
                with fs.open_input_stream(
                    posixpath.join(root, path), compression=None
                ) as stream:
                    size, digest = 0, hashlib.sha256()
                    while block := stream.read_buffer(_HASH_BUFFER_BYTES):
                        digest.update(block)
                        size += len(block)
                return {"path": path, "size": size, "digest": digest.hexdigest()}
            except (FileNotFoundError, PermissionError):
                return {"path": path}

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(hash_file, batch["path"].to_pylist())], _CHECKSUM_ARROW_SCHEMA
            )

    paths = listing.files.select("path").repartition(listing.tasks, "path")
    checksums = paths.mapInArrow(hash_files, "path string, size bigint, digest string")
    return _select_file_metadata(checksums, col("size"), col("digest"))


def _select_file_metadata(files: DataFrame, size: Column, digest: Column) -> DataFrame:
    path = col("path")
    path_columns = text.file_stem(path).alias("stem"), select_parser(path).alias(
        "route"
    )
    return files.select(
        path, *path_columns, size.alias("size_bytes"), digest.alias("file_hash")
    )


def _list_folders(folders: DataFrame, root_uri: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(root_uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                path_info = fs.get_file_info(
                    posixpath.join(root, folder).removesuffix("/")
                )
                entries = (
                    {
                        "path": posixpath.relpath(info.path, root),
                        "is_folder": not info.is_file,
                        "size": info.size,
                        "modified_at": info.mtime,
                    }
                    for info in (
                        [path_info]
                        if path_info.is_file
                        else fs.get_file_info(FileSelector(path_info.path))
                    )
                    if info.type in (FileType.File, FileType.Directory)
                )
                while batch_rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows, _ENTRY_ARROW_SCHEMA)

    return folders.mapInArrow(
        list_entries,
        "path string, is_folder boolean, size bigint, modified_at timestamp",
    )


def _read_contents(paths: DataFrame, root_uri: str) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(root_uri)
        files, size = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                with fs.open_input_file(posixpath.join(root, path)) as stream:
                    content = stream.read() if stream.size() <= MAX_FILE_BYTES else None
            except (FileNotFoundError, PermissionError):
                content = None
            files.append({"path": path, "content": content})
            size += len(content or b"") + len(path)
            if size >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files, _FILE_ARROW_SCHEMA)
                files, size = [], 0
        yield pa.RecordBatch.from_pylist(files, _FILE_ARROW_SCHEMA)

    return paths.mapInArrow(read_files, FILE_SCHEMA)
