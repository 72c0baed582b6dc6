"""List and open archive files, uncompressed or gzipped."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.llm import task_files

MAX_LINE_BYTES = 1 << 16
DECOMPRESSION_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)
_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 1 << 20


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list files with the given extension, with or without ``.gz``, as a ``file`` column of URIs."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension}{{,.gz}}"
    )
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file"))


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with task_files.open_file(uri) as source:
        stream = io.BufferedReader(source, _READ_CHUNK_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def read_block(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` bytes in chunks, so that a corrupt length cannot cause a large up-front allocation."""
    chunks = []
    while n_bytes and (chunk := stream.read(min(n_bytes, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    return b"".join(chunks)
