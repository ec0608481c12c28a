"""Small-file I/O and folder operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_subfolders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the sorted names of the direct subfolders that contain the given file."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped_folder}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def list_folder(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the names of the folder's entries, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else None
    )


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a folder. Raises ``OSError`` if the destination already exists or the rename fails."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, destination)
    if fs.exists(dst_path) or not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {source} to {destination}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders written by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, content: str | Iterable[str]) -> None:
    """Write a UTF-8 file from a string or an iterable of chunks, which are streamed in batches to limit memory use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        for batch in batched([content] if isinstance(content, str) else content, 1000):
            stream.write("".join(batch).encode())
    finally:
        stream.close()


def read_first_visible_char(spark: SparkSession, uri: str) -> str:
    """Return the file's first printable, non-whitespace ASCII character, or an empty string if there is none."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec, stream = codec_factory_cls(spark._jsc.hadoopConfiguration()).getCodec(
        hadoop_path
    ), fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return next(
            (chr(byte) for byte in iter(stream.read, -1) if 0x20 < byte < 0x7F), ""
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_text(spark, path))


def write_small_csv(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small result, such as one row per model or feature, to a single CSV file, preserving row order."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    write_text(spark, path, buffer.getvalue())
