"""Read text files of any name or size as numbered lines."""

import io
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from threadmill.filesystem import open_in_task
from threadmill.operators.ordering import OrderedGroups
from threadmill.scratch import materialize
from threadmill.sources.files import BYTES_PER_BATCH, FileListing

# Paths that Spark's text source skips or cannot open: hidden files, names with colons, and LZ4 or Zstandard files.
_SPARK_UNSUPPORTED_PATH_PATTERN = r"(\A|/)[._]|:|\.(lz4|zst|_COPYING_)\z"
_LINES_PER_CHUNK = 1 << 16
_BYTES_PER_CHUNK = 1 << 20
_CHUNK_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "first": pa.int64(), "lines": pa.list_(pa.binary())}
)


def read_lines(listing: FileListing) -> DataFrame:
    """Read the listed files as ``(path, modified_at, line_no, line)`` rows.

    Lines are numbered from 0 in order of path and position. Line feed is the only terminator, and it is optional on
    the last line. Each compressed or hidden file is read by a single task.
    """
    spark = listing.files.sparkSession
    root = unquote(listing.root_uri)
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    scan = reader.text(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", posixpath.join(root, listing.top))
    )
    full_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    rel_path = substr(
        regexp_replace(full_path, r"\A\w+:/+", ""),
        lit(len(re.sub(r"\A\w+:/+", "", root)) + 2),
    )
    lines = scan.filter(~rel_path.rlike(_SPARK_UNSUPPORTED_PATH_PATTERN)).select(
        rel_path.alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary").alias("line"),
    )
    unsupported_files = listing.files.filter(
        col("path").rlike(_SPARK_UNSUPPORTED_PATH_PATTERN)
    )
    lines = (
        lines
        if unsupported_files.isEmpty()
        else lines.union(_stream_lines(unsupported_files, listing))
    )
    lines = materialize(
        lines.withColumn(
            "piece", call_function("div", col("place"), lit(_LINES_PER_CHUNK))
        )
    )

    chunk_keys = ["path", "start", "piece"]
    chunks = materialize(
        lines.groupBy(chunk_keys).agg(
            F.min("place").alias("lowest"), count("*").alias("lines")
        )
    )
    chunks = materialize(
        OrderedGroups(chunks, (), chunk_keys).scan(sum_before={"first": col("lines")})
    )
    line_no = (col("first") + col("place") - col("lowest")).alias("line_no")
    return lines.join(chunks, chunk_keys).select(
        "path", "modified_at", line_no, col("line").cast("string")
    )


def read_lines_by_file(listing: FileListing, suffix: str = "") -> DataFrame:
    """Read the files ending in ``suffix`` as ``(path, line_no, line)`` rows, numbered from 0 within each file.

    This suits large numbers of small files, which Spark's text source would list on the driver and pack only a few
    per partition. Each task streams its files and numbers their lines as it reads, so no lines are shuffled.
    """
    root_uri = listing.root_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(root_uri)
        chunks, size = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(
                fs.open_input_stream(posixpath.join(root, path))
            ) as file:
                line_no = 0
                while lines := file.readlines(_BYTES_PER_CHUNK):
                    chunks.append(
                        {
                            "path": path,
                            "first": line_no,
                            "lines": [line.removesuffix(b"\n") for line in lines],
                        }
                    )
                    line_no, size = line_no + len(lines), size + len(path) + sum(
                        map(len, lines)
                    )
                    if size >= _BYTES_PER_CHUNK:
                        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_ARROW_SCHEMA)
                        chunks, size = [], 0
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_ARROW_SCHEMA)

    paths = (
        listing.files.select("path")
        .filter(col("path").endswith(suffix))
        .repartition(listing.tasks, "path")
    )
    chunks = paths.mapInArrow(
        read_partition, "path string, first bigint, lines array<binary>"
    )
    lines = chunks.select("path", "first", posexplode("lines").alias("place", "line"))
    return lines.select(
        "path",
        (col("first") + col("place")).alias("line_no"),
        col("line").cast("string"),
    )


def _stream_lines(files: DataFrame, listing: FileListing) -> DataFrame:
    root_uri = listing.root_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(root_uri)
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            with io.BufferedReader(
                fs.open_input_stream(posixpath.join(root, row["path"][0].as_py()))
            ) as file:
                while lines := file.readlines(BYTES_PER_BATCH):
                    yield row.take([0] * len(lines)).append_column(
                        "line", [line.removesuffix(b"\n") for line in lines]
                    )

    partitioned = files.select("path", "modified_at").repartition(listing.tasks, "path")
    lines = partitioned.mapInArrow(
        read_partition, "path string, modified_at timestamp, line binary"
    )
    return lines.select(
        "path", "modified_at", lit(0), monotonically_increasing_id(), "line"
    )
