"""Distribution of this package to executors that do not have it installed."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from shelfcast.sources.files import TemporaryFolder
from shelfcast.sources.scratch import get_checkpoint_dir

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE}")
