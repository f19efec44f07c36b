"""Access the cluster's shared checkpoint directory from within a task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


@contextmanager
def work_folder(parent_uri: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory for a single task attempt and delete it on exit."""
    filesystem, parent_path = open_location(parent_uri)
    temp_dir = f"{parent_path}/work-{uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield fs.SubTreeFileSystem(temp_dir, filesystem)
    finally:
        filesystem.delete_dir(temp_dir)
