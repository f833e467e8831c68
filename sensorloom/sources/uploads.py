"""Streaming source that discovers files in an upload directory."""

import hashlib
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from sensorloom.operators.keyed import union_all
from sensorloom.sources.folders import Folder, escape_glob, file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Uploads:
    """All files under ``folder``, processed in micro-batches of ``files_per_batch``."""

    folder: str
    files_per_batch: int = 1000

    def stream(self, copy_dir: Folder) -> DataFrame:
        """Stream the ``path`` of every existing and new non-empty file, regardless of its name.

        Hidden files are copied to ``copy_dir`` whenever a job starts, and are read from there.
        """
        source_dir = Folder(copy_dir.spark, self.folder)
        copy_hidden_files(source_dir, copy_dir)
        reader = (
            file_stream_reader(copy_dir.spark, self.files_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        return union_all(
            *(
                reader.load(escape_glob(folder.path)).select("path")
                for folder in (source_dir, copy_dir)
            )
        )


def copy_hidden_files(source_dir: Folder, copy_dir: Folder) -> None:
    """Copy each hidden file once, as a single-part upload. Spark cannot read files starting with ``_`` or ``.``."""
    copy_dir.create()
    for hidden_file in source_dir.hidden_files():
        target = copy_dir / hashlib.sha256(hidden_file.path.encode()).hexdigest()
        if not target.exists():
            name = hidden_file.path.rpartition("/")[2]
            staging_dir = copy_dir.staging()
            hidden_file.copy_to(staging_dir / f"file_name={quote(name)}/part{name}")
            staging_dir.publish_as(target)


def get_upload_name(path: str) -> str:
    """Return the file name or, for a part file, the name of the upload it belongs to."""
    _, separator, suffix = path.rpartition("/file_name=")
    return (
        unquote(suffix.partition("/")[0])
        if separator and "/" in suffix
        else path.rpartition("/")[2]
    )
