"""Text file readers that apply the same parsing rules regardless of file size.

Lines end in LF or CRLF, and the last may be unterminated; any other CR is part of the line. A leading byte order
mark is stripped. Paths are relative to the input folder.
"""

import re
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalcast.sources import folders
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import create_small_df

MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_BYTE_ORDER_MARK = "\ufeff"
_SPLIT_KEYS = ["file_path", "split_start"]


class TextFiles(NamedTuple):
    """Small files read whole as (file_path, text), and any large files read in splits as (file_path, line_no, line)."""

    whole: DataFrame
    split: DataFrame | None


def strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_lines(text: Column) -> Column:
    return F.split(F.replace(strip_bom(text), F.lit("\r\n"), F.lit("\n")), "\n")


def read_text_files(
    spark: SparkSession,
    folder: str,
    file_list: DataFrame | None = None,
    whole_file_bytes: float = MAX_WHOLE_FILE_BYTES,
) -> TextFiles:
    """Read each file under a folder, or a single file, once. If `file_list` is given, only those files are opened.

    Spark already holds the file listing on the driver, so files are filtered there by name and size.
    """
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    root = _root_path_prefix(spark, folder)
    # Spark's scans skip zero-byte files, which appear only in `inputFiles()`.
    paths = {
        unquote(urlsplit(uri).path)[len(root) :]: unquote(uri)
        for uri in listing.inputFiles()
    }
    sizes = dict(listing.select(_relative_file_path(root), "length").collect())
    if file_list is not None:
        existing_files = create_small_df(spark, zip(paths), "file_path string")
        paths = {
            name: paths[name]
            for (name,) in existing_files.join(
                file_list, "file_path", "left_semi"
            ).collect()
        }

    def scan(whole: bool) -> DataFrame | None:
        names = [
            name
            for name in paths
            if name in sizes and (sizes[name] <= whole_file_bytes) == whole
        ]
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", paths[name]) for name in names
        ]
        return (
            spark.read.text(
                escaped_paths, wholetext=whole, lineSep="\n", recursiveFileLookup=True
            )
            if names
            else None
        )

    whole_files = create_small_df(
        spark,
        [(name, "") for name in paths if name not in sizes],
        "file_path string, text string",
    )
    small_files = scan(whole=True)
    large_file_lines = scan(whole=False)
    if small_files is not None:
        whole_files = whole_files.union(
            small_files.select(_relative_file_path(root), "value")
        )
    return TextFiles(
        whole_files,
        None if large_file_lines is None else _numbered_lines(large_file_lines, root),
    )


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream whole files from a folder as (file_path, text, modified_at), with `modified_at` in UTC."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        _relative_file_path(_root_path_prefix(spark, folder)),
        F.col("value").alias("text"),
        F.convert_timezone(
            None, F.lit("UTC"), "_metadata.file_modification_time"
        ).alias("modified_at"),
    )


def _root_path_prefix(spark: SparkSession, folder: str) -> str:
    """Return the folder prefix shared by all file URIs, without the scheme and authority."""
    path = re.sub(r"\A[^:]+:(//[^/]*)?", "", folders.qualify_path(spark, folder))
    return (
        path.rpartition("/")[0] if folders.is_file(spark, folder) else path.rstrip("/")
    ) + "/"


def _relative_file_path(root: str) -> Column:
    encoded = F.regexp_replace("_metadata.file_path", r"\A[^:]+:(//[^/]*)?", "")
    return F.substr(
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), F.lit(len(root) + 1)
    ).alias("file_path")


def _numbered_lines(raw_lines: DataFrame, root: str) -> DataFrame:
    # Each split is read sequentially by a single task, so `read_no` is consecutive within a split.
    lines = materialize(
        raw_lines.select(
            _relative_file_path(root),
            F.col("_metadata.file_block_start").alias("split_start"),
            "_metadata.file_size",
            F.monotonically_increasing_id().alias("read_no"),
            "value",
        )
    )
    split_stats = lines.groupBy(*_SPLIT_KEYS, "file_size").agg(
        F.count("*").alias("lines"),
        F.min("read_no").alias("first_no"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_path")
    lines_before = F.sum("lines").over(file_window.orderBy("split_start")) - F.col(
        "lines"
    )
    # The reader strips line terminators and the BOM, so use the file size to detect a missing trailing newline.
    size_difference = F.col("file_size") - F.sum("bytes").over(file_window)
    is_unterminated = size_difference.isin(-1, len(_BYTE_ORDER_MARK.encode()) - 1)
    offsets = split_stats.select(
        *_SPLIT_KEYS,
        (lines_before - F.col("first_no") + 1).alias("shift"),
        F.when(is_unterminated, F.sum("lines").over(file_window)).alias("unended_no"),
    )
    line_no = F.col("read_no") + F.col("shift")
    line = F.when(line_no == F.col("unended_no"), F.col("value")).otherwise(
        F.regexp_replace("value", r"\r\z", "")
    )
    return lines.join(materialize(offsets), _SPLIT_KEYS).select(
        "file_path", line_no.alias("line_no"), line.alias("line")
    )
