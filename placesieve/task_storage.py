"""Shared storage access for Python tasks, which cannot call into the JVM and use PyArrow file systems instead."""

import re
import sys

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent by mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return re.sub(r"\As3[an]:", "s3:", uri)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI or local path to a PyArrow file system and a path within it. Raises on unsupported schemes."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:/", uri):
        return FileSystem.from_uri(to_arrow_uri(uri))
    return LocalFileSystem(), uri
