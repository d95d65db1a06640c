"""Direct file access on the same filesystems that Spark reads and writes."""

import os
import posixpath
import re
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession

from demandlab.session import is_local

_URI_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default filesystem so Spark and Arrow resolve it identically.

    On a cluster, an unqualified path is rejected if it would resolve to each executor's local disk.
    """
    path = os.fspath(path).rstrip("/")
    if _URI_SCHEME_PATTERN.match(path):
        return path
    default_fs = _default_filesystem(spark)
    if default_fs.startswith("file:") or not _URI_SCHEME_PATTERN.match(default_fs):
        if not is_local(spark):
            raise ValueError(
                f"Name the storage of {path}; use file: for a folder that all share"
            )
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"Use an absolute path or a URI on {default_fs}: {path}")
    return default_fs.rstrip("/") + path


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its filesystem and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_dir(uri: str) -> list[str]:
    """Return a directory's sorted entry names (non-recursive), or [] if it does not exist."""
    filesystem, path = locate(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


def read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read a file's raw bytes without decompressing, regardless of its extension."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_atomically(
    filesystem: fs.FileSystem, path: str, content: bytes, staged: str
) -> None:
    """Write content to ``staged``, then move it to ``path`` so readers never see a partial file."""
    filesystem.create_dir(posixpath.dirname(path))
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        raise IsADirectoryError(f"A folder is in the way: {path}")
    with filesystem.open_output_stream(staged, compression=None) as stream:
        stream.write(content)
    filesystem.move(staged, path)


@lru_cache(maxsize=1)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]
