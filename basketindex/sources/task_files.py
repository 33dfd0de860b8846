"""Executor-side file access for tasks that need to read only part of a file."""

import codecs
import io
import re
import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Compression formats whose framing only Hadoop can read.
_HADOOP_ONLY_EXTENSIONS = (".deflate", ".gzip", ".lz4", ".snappy", ".zstd")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or unescaped URI to an Arrow filesystem and a path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def read_first_line(path: str) -> bytes | None:
    """Return a file's first line without the BOM or line feed, or None if Arrow cannot read it."""
    if path.endswith(_HADOOP_ONLY_EXTENSIONS):
        return None
    try:
        filesystem, fs_path = resolve_filesystem(path)
        with io.BufferedReader(filesystem.open_input_stream(fs_path)) as reader:
            return reader.readline().removeprefix(codecs.BOM_UTF8).removesuffix(b"\n")
    except (OSError, pa.ArrowException):
        return None


# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
