"""File-system access for small per-file work: listing a dataset folder and reading file headers.

Listing is distributed: the driver lists only the top level of the root, then executors list each
top-level folder recursively. Unlike Spark's file index this listing keeps every file, including
zero-byte files and names starting with ``_`` or ``.``, so markers and empty files can be reported.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("modification_time", T.TimestampType(), True),
    ]
)


def arrow_uri(uri: str) -> str:
    """The URI with the scheme that Arrow knows: Spark writes ``s3a`` or ``s3n`` where Arrow says ``s3``."""
    scheme, colon, rest = uri.partition(":")
    return ("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a path or URI to a filesystem and a path inside it."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        local = parsed.path if parsed.scheme else uri
        return pafs.LocalFileSystem(), local.rstrip("/") or "/"
    filesys, inner = pafs.FileSystem.from_uri(arrow_uri(uri))
    return filesys, inner.rstrip("/")


def spark_path(uri_root: str, inner_root: str, inner_path: str) -> str:
    """The path of a file as Spark reports it in ``_metadata.file_path``."""
    parsed = urlparse(uri_root)
    if parsed.scheme in ("", "file"):
        return "file:" + inner_path
    return f"{parsed.scheme}://{parsed.netloc}" + (
        inner_path if inner_path.startswith("/") else "/" + inner_path
    )


def _mtime(info: pafs.FileInfo):
    t = info.mtime
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t


def list_files(spark: SparkSession, root: str, *, tasks: int | None = None, max_depth: int = 3) -> DataFrame:
    """Every file under ``root`` at any depth: ``path`` (as Spark names it), ``length``, ``modification_time``.

    Nothing is filtered out. The driver lists folder levels (at most ``max_depth``) until there are
    enough subfolders to keep every task busy; executors then list the subfolders recursively.
    """
    filesys, inner = filesystem(root)
    want = tasks or spark.sparkContext.defaultParallelism
    top_files: list[tuple] = []
    dirs = [inner]
    for _ in range(max_depth):
        children = [
            i for d in dirs for i in filesys.get_file_info(pafs.FileSelector(d, recursive=False))
        ]
        top_files += [
            (spark_path(root, inner, i.path), int(i.size or 0), _mtime(i))
            for i in children
            if i.type == pafs.FileType.File
        ]
        dirs = [i.path for i in children if i.type == pafs.FileType.Directory]
        if len(dirs) >= want or not dirs:
            break
    listing = spark.createDataFrame(top_files, LISTING_SCHEMA)
    if not dirs:
        return listing

    def list_tree(batches):
        filesys_, _ = filesystem(root)
        for batch in batches:
            rows = []
            for d in batch["dir"]:
                for i in filesys_.get_file_info(pafs.FileSelector(d, recursive=True)):
                    if i.type == pafs.FileType.File:
                        rows.append((spark_path(root, inner, i.path), int(i.size or 0), _mtime(i)))
            yield pd.DataFrame(rows, columns=["path", "length", "modification_time"])

    folders = spark.createDataFrame([(d,) for d in dirs], "dir string")
    listed = folders.repartition(max(1, min(len(dirs), want * 4))).mapInPandas(list_tree, LISTING_SCHEMA)
    return listing.unionByName(listed)


def file_name(path_col) -> "F.Column":
    """Last component of a path."""
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def is_hidden_name(path_col) -> "F.Column":
    """True for files Spark's readers skip by name: those starting with ``_`` or ``.``."""
    return file_name(path_col).rlike(r"^[_.]")


BOM = b"\xef\xbb\xbf"


def read_first_line(filesys: pafs.FileSystem, inner_path: str, chunk: int = 65536) -> tuple[bytes, bool]:
    """The first line of a file without its line end, and whether the file starts with a BOM."""
    buf = b""
    with filesys.open_input_stream(inner_path) as stream:
        while b"\n" not in buf:
            piece = stream.read(chunk)
            if not piece:
                break
            buf += piece
    has_bom = buf.startswith(BOM)
    if has_bom:
        buf = buf[len(BOM):]
    line = buf.split(b"\n", 1)[0]
    if line.endswith(b"\r"):
        line = line[:-1]
    return line, has_bom


def inner_path_of(spark_file_path: str) -> str:
    """The path inside its filesystem; local names may hold any character, also ``?``, ``#`` and ``%``."""
    if spark_file_path.startswith(("/", "file:")):
        return "/" + spark_file_path.removeprefix("file:").lstrip("/")
    parsed = urlparse(spark_file_path)
    return parsed.netloc + parsed.path if parsed.scheme not in ("hdfs",) else parsed.path


def spark_root(root: str) -> str:
    """``root`` in the form Spark uses for file paths, without a trailing slash."""
    _, inner = filesystem(root)
    return spark_path(root, inner, inner).rstrip("/")


def relative_path(path_col, root: str) -> "F.Column":
    """A Spark file path relative to ``root`` (the part after ``root/``)."""
    prefix = spark_root(root) + "/"
    return F.when(
        path_col.startswith(prefix), path_col.substr(len(prefix) + 1, 1 << 30)
    ).otherwise(path_col)
