"""Make this package importable in the executors' Python workers."""

import io
import uuid
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from gustline.sources.scratch import create_application_folder

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package once per application, so executors do not need it installed.

    The archive remains on shared storage so that executors that start later can also fetch it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, files(__package__), __package__)
        folder = create_application_folder(spark, "code")
        name = f"{__package__}-{uuid.uuid4().hex}.zip"
        folder.write(name, buffer.getvalue())
        sc.addPyFile(folder.child(name).qualified())
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
