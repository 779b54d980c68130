"""Distribute this library to executors so tasks can import it without installing it."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from rulewright.sources import files
from rulewright.sources.scratch import new_scratch_path

_PACKAGE = "rulewright"
_ARCHIVE = "rulewright-tasks.zip"
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped library source to current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
        files.write_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
