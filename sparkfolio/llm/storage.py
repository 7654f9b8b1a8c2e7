"""Intermediate tables and raw files in the folder that driver and executors share."""

from __future__ import annotations

import io
import tempfile

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from sparkfolio.session import fresh_folder


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so that work already done outlives a lost executor and
    a step that is read twice is computed once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path behind a shared folder's URI or path."""
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, content: bytes | memoryview) -> None:
    """Write a whole file, making its folder."""
    files, path = open_filesystem(uri)
    files.create_dir(path.rpartition("/")[0])
    with files.open_output_stream(path) as out:
        out.write(content)


def mapped(uri: str, dtype: str) -> np.ndarray:
    """A flat file of numbers, memory-mapped; from a remote store it is first copied to an unnamed local file."""
    files, path = open_filesystem(uri)
    if files.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with files.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(io.DEFAULT_BUFFER_SIZE << 8):
            copy.write(block)
        return np.memmap(copy, dtype, "r")
