"""Distribute this package so that Python tasks can import it on executors that lack it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from notelake.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    Does nothing if the package was imported from an archive, as `--py-files` already shipped it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark)
    folder.create_bytes(f"{folder.name}.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{folder.name}.zip")
    _shipped_contexts.add(sc)
