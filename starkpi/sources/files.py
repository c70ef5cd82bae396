"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# For large, long-lived tables, where file size matters more than compression time.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute path with its scheme."""
    return resolve(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.isFile(path)


def fingerprint_files(df: DataFrame) -> dict[str, str]:
    """Return the input files of `df`, keyed by a hash of their path, size and modification time."""
    spark, files_by_fingerprint = df.sparkSession, {}
    for location in map(unquote, df.inputFiles()):
        file_system, path = resolve(spark, location)
        status = file_system.getFileStatus(path)
        file_metadata = f"{location} {status.getLen()} {status.getModificationTime()}"
        files_by_fingerprint[
            hashlib.blake2b(file_metadata.encode(), digest_size=12).hexdigest()
        ] = location
    return files_by_fingerprint


def create_overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at `location`. Raise `ValueError` if `df` reads from it."""
    spark = df.sparkSession
    if exists(spark, location):
        target_prefix = _to_uri_prefix(resolve(spark, location)[1].toUri().toString())
        if any(
            _to_uri_prefix(file).startswith(target_prefix) for file in df.inputFiles()
        ):
            raise ValueError(
                f"{location} cannot be replaced by a table that is computed from it"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _to_uri_prefix(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}/"


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly inside `directory`."""
    file_system, path = resolve(spark, directory)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, location: str) -> str:
    """Read the first line of a UTF-8 file of any size, without the line terminator."""
    file_system, path = resolve(spark, location)
    reader = spark._jvm.java.io.BufferedReader(
        spark._jvm.java.io.InputStreamReader(file_system.open(path), "UTF-8")
    )
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    file_system, path = resolve(spark, location)
    _, temp_path = resolve(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)
