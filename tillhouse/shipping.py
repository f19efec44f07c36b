"""Make this library importable by the Python workers of a cluster on which it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.sources.files import get_checkpoint_root

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application."""
    context = spark.sparkContext
    with _lock:
        if context in _shipped_contexts:
            return
        archive = get_checkpoint_root(spark) / f"tillhouse-{uuid4().hex}.zip"
        archive.write_bytes(_zip_modules())
        archive.remove_at_exit()
        context.addPyFile(archive.qualified())
        _shipped_contexts.add(context)


def _zip_modules() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
