"""Direct file I/O from Spark tasks, on a shared mount or any Arrow-supported file system."""

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from quarterwatt.storage import paths
from quarterwatt.storage.workspace import new_temp_path


def resolve_empty_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Return the full URI of ``folder``, which must be empty. Defaults to a new shared folder."""
    folder = folder or new_temp_path(spark, purpose)
    if paths.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return resolve_uri(spark, folder)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Fully qualify a path as Spark does, so that every task resolves it to the same location."""
    file_system, hadoop_path = paths.resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    file_system, path = _locate(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as sink:
        yield sink
    file_system.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for reading: memory-mapped if it is locally mounted, otherwise as a stream."""
    file_system, path = _locate(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)


def read_table(uri: str) -> pa.Table:
    """Read a small Parquet table without Spark."""
    file_system, path = _locate(uri)
    return parquet.read_table(path, filesystem=file_system)


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a file so that workers on the same machine share one copy of its pages.

    Remote files are first downloaded and cached in the executor's ``SparkFiles`` directory.
    """
    file_system, path = _locate(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_path = SparkFiles.get(hashlib.sha256(uri.encode()).hexdigest())
        if not os.path.exists(cache_path):
            with file_system.open_input_file(path) as source, writing(
                cache_path
            ) as sink:
                sink.write(source.read_buffer())
        path = cache_path
    with pa.memory_map(path) as source:
        return source.read_buffer()


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri)
