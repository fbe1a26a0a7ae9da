"""Distribute the library's source code to executors for use in Python tasks."""

import io
import threading
import zipfile
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

import binwright
from binwright.plans.staging import new_scratch_path
from binwright.sources.filesystem import resolve_hadoop_path

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors once per application, so they do not need it installed."""
    package_dir = Path(binwright.__file__).parent
    with _lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        fs, zip_path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'code')}.zip"
        )
        with closing(fs.create(zip_path)) as stream:
            stream.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
        _shipped_app_ids.add(spark.sparkContext.applicationId)
