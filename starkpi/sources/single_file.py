"""Merge part files written in parallel into a single file, for consumers that cannot read a directory."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable
from contextlib import closing
from itertools import accumulate

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Row, SparkSession

from starkpi.sources.files import list_names, resolve


def write_single_file(
    spark: SparkSession,
    location: str,
    header: bytes,
    write_parts: Callable[[str], None],
) -> None:
    """Write one file at `location`: `header`, then the part files that `write_parts` writes to a staging directory.

    The target is created or overwritten only once the merged file is complete. On a mounted file system, tasks
    copy the parts to their offsets in parallel. On HDFS, they are concatenated without copying data. Other
    file systems support neither, so the parts are streamed through the driver.
    """
    file_system, target = resolve(spark, location)
    if file_system.isDirectory(target):
        raise ValueError(f"{location} is a folder")
    scheme = file_system.getScheme()
    hadoop = spark._jvm.org.apache.hadoop.fs
    if scheme == "file":
        # Use the raw file system to avoid writing a .crc checksum file next to the output.
        file_system = file_system.getRawFileSystem()
    staging_dir = f"{target.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    try:
        write_parts(staging_dir)
        parts = [
            hadoop.Path(f"{staging_dir}/{name}")
            for name in list_names(spark, staging_dir)
            if name.startswith("part-")
        ]
        merged_file = hadoop.Path(f"{staging_dir}/whole")
        sizes = [file_system.getFileStatus(part).getLen() for part in parts]
        with closing(file_system.create(merged_file, False)) as stream:
            stream.write(header)
            for part in [] if scheme in ("file", "hdfs") else parts:
                with closing(file_system.open(part)) as source:
                    source.transferTo(stream)
        if scheme == "file":
            _copy_parts_in_parallel(
                spark, merged_file, parts, list(accumulate(sizes, initial=len(header)))
            )
        elif scheme == "hdfs" and any(sizes):
            file_system.concat(
                merged_file,
                _to_java_array(
                    spark, hadoop.Path, [p for p, size in zip(parts, sizes) if size]
                ),
            )
        if not file_system.rename(merged_file, target):
            overwrite = _to_java_array(
                spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
            )
            hadoop.FileContext.getFileContext(
                target.toUri(), file_system.getConf()
            ).rename(merged_file, target, overwrite)
    finally:
        file_system.delete(hadoop.Path(staging_dir), True)


def _copy_parts_in_parallel(
    spark: SparkSession,
    merged_file: JavaObject,
    parts: list[JavaObject],
    offsets: list[int],
) -> None:
    """Copy each part file to its byte offset in `merged_file`. Task retries are idempotent."""
    merged_path = merged_file.toUri().getPath()

    def copy_part(part: Row) -> None:
        with open(part.path, "rb") as source, open(merged_path, "r+b") as target:
            target.seek(part.offset)
            shutil.copyfileobj(source, target)

    part_offsets = [
        (part.toUri().getPath(), offset) for part, offset in zip(parts, offsets)
    ]
    spark.createDataFrame(part_offsets, "path string, offset long").coalesce(
        max(len(part_offsets), 1)
    ).foreach(copy_part)


def _to_java_array(
    spark: SparkSession, element_class: JavaClass, items: list[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(element_class, len(items))
    array[:] = items
    return array
