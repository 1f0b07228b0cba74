"""Write reports as a queryable table of lines and as human-readable Markdown files."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)

from threadmill.filesystem import Folder, open_in_task
from threadmill.operators.reports import INDEX_PATH, LINK_TARGET_PATTERN
from threadmill.sources.files import list_tree
from threadmill.sources.lines import read_lines_by_file

LINE_SCHEMA = "path string, line_no bigint, line string"

_LINES_PER_CHUNK = 4096
# Maximum file name length on common file systems.
_MAX_NAME_BYTES = 255
_FAST_RENAME_FILESYSTEMS = ("local", "hdfs")


def write_reports(lines_df: DataFrame, folder: str, files: bool = True) -> None:
    """Write the ``<folder>/lines`` table and, if ``files`` is set, one file per report at :func:`report_file_path`.

    Each file is written by a single task. To limit that task's work, upstream tasks concatenate the lines of a long
    report into chunks, which it streams out one at a time.
    """
    spark = lines_df.sparkSession
    lines_df.sortWithinPartitions("path", "line_no").write.mode("overwrite").parquet(
        f"{folder}/lines"
    )
    if not files:
        return
    root_uri = Folder(spark, folder).uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_in_task(root_uri)
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["file"].to_pylist(), batch["text"])
        )
        created_folders = set()
        for file, file_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
            target_path = posixpath.join(root, file)
            if (parent := posixpath.dirname(target_path)) not in created_folders:
                fs.create_dir(parent)
                created_folders.add(parent)
            # Write then rename so duplicate task attempts cannot corrupt a file. Object store writes are already atomic.
            write_path = (
                posixpath.join(parent, f".{uuid.uuid4().hex}")
                if fs.type_name in _FAST_RENAME_FILESYSTEMS
                else target_path
            )
            with fs.open_output_stream(write_path, compression=None) as stream:
                stream.writelines(text.as_buffer() for _, text in file_chunks)
            if write_path != target_path:
                fs.move(write_path, target_path)
        yield from ()

    path, line = col("path"), col("line")
    link_target = regexp_extract(line, LINK_TARGET_PATTERN, 1)
    relinked_line = regexp_replace(
        line,
        lit(LINK_TARGET_PATTERN),
        concat(lit("("), report_file_path(link_target), lit(")")),
    )
    numbered_line = struct(
        "line_no", when(path == INDEX_PATH, relinked_line).otherwise(line).alias("line")
    )
    text = array_join(sort_array(collect_list(numbered_line))["line"], "\n")
    chunks_df = (
        read_reports(spark, folder)
        .groupBy("path", floor(col("line_no") / _LINES_PER_CHUNK).alias("piece"))
        .agg(concat(when(col("piece") > 0, "\n").otherwise(""), text).alias("text"))
        .withColumn("file", report_file_path(path))
    )
    sorted_df = (
        chunks_df.repartition("file")
        .sortWithinPartitions("file", "piece")
        .select("file", "text")
    )
    sorted_df.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all report lines in ``folder``. Files are sorted by path, so path filters can skip most of the data."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/lines")


def read_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Markdown files line by line. Unlike in the table, a newline inside a value also starts a new row."""
    return read_lines_by_file(list_tree(spark, folder), ".md")


def report_file_path(path: Column) -> Column:
    """Return a report's file path, truncated with a hash suffix if the name exceeds the file system limit."""
    name = substring_index(path, "/", -1)
    truncated_path = format_string(
        "%s~%s.md", left(path, length(path) - length(name) + 40), sha2(path, 256)
    )
    traversal_error = raise_error(
        format_string("The report path '%s' leaves the reports folder.", path)
    )
    traversal_check = when(path.rlike(r"\A/|(\A|/)\.\.(/|\z)"), traversal_error)
    return traversal_check.when(
        octet_length(name) > _MAX_NAME_BYTES, truncated_path
    ).otherwise(path)
