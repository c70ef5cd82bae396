"""Resolve job output locations and distribute the package to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starkpi.sources.files import qualify_path, resolve

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = "starkpi-code.zip"
_distribution_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave it unset; it then gets a temporary folder,
    which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="starkpi-")
        file_system, temp_path = resolve(spark, folder)
        file_system.deleteOnExit(temp_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/starkpi/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return `output_dir`, which must differ from `data_dir`, or a new shared path if it is None."""
    if output_dir is None:
        return new_shared_path(spark, "output")
    if qualify_path(spark, output_dir) == qualify_path(spark, data_dir):
        raise ValueError("the output folder must differ from the input folder")
    return output_dir


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via a zip in the shared folder, once per application."""
    sc = spark.sparkContext
    with _distribution_lock:
        loaded_from_archive = not _PACKAGE_DIR.is_dir()
        if loaded_from_archive or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        file_system, path = resolve(
            spark, f"{new_shared_path(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        stream = file_system.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        file_system.deleteOnExit(path.getParent())
        sc.addPyFile(path.toString())
