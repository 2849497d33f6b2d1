"""Write incoming CSV text to files in the landing folder for the jobs to ingest."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.shipping import ship_library
from gustline.sources.folders import Folder

FILE_NAME = "file_name"
SUBFOLDER = "subfolder"
LANDED_AT = "landed_at"
CSV_TEXT = "csv_text"

_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[%/:\\*?\[\]{}\x00-\x1f]")


def land_files(files: DataFrame, landing_folder: str) -> int:
    """Write each ``csv_text`` unchanged to ``file_name`` as UTF-8 and return the file count.

    A file goes into its ``subfolder`` if ``files`` has that column and it is not null. Writes run
    on the executors, so the folder must be on shared storage. Each file write is atomic and
    idempotent.
    """
    ship_library(files.sparkSession)
    folder = Folder(files.sparkSession, landing_folder)
    folder.create()
    uri = re.sub(r"^s3[an]:", "s3:", quote(folder.qualified(), safe="/:@"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            destinations = zip(
                batch[SUBFOLDER].to_pylist(), batch[FILE_NAME].to_pylist()
            )
            for (subfolder, name), text in zip(destinations, batch[CSV_TEXT]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(text.as_buffer())
                if subfolder:
                    fs.create_dir(f"{root}/{encode_landing_path(subfolder)}")
                fs.move(temp_path, f"{root}/{encode_landing_path(subfolder, name)}")
            yield pa.record_batch({"files": [batch.num_rows]})

    subfolder = (
        F.col(SUBFOLDER) if SUBFOLDER in files.columns else F.lit(None).cast("string")
    )
    files_to_write = files.select(subfolder.alias(SUBFOLDER), FILE_NAME, CSV_TEXT)
    return (
        files_to_write.mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def encode_landing_path(*names: str | None) -> str:
    """Build a path relative to the landing folder from the original folder and file names.

    Spark skips names that start with ``.`` or ``_`` and cannot handle some characters in paths, so
    those are percent-encoded.
    """
    return "/".join(
        _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        for name in names
        if name
    )


def decode_landing_path(encoded_path: Column) -> Column:
    """Reverse both Spark's URL encoding and :func:`encode_landing_path` on a file name or path."""
    return _percent_decode(_percent_decode(encoded_path))


def _percent_decode(name: Column) -> Column:
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)
