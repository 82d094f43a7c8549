"""SparkSession setup. The library also works with an externally created session."""

import io
import threading
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

from pyspark.sql import SparkSession

from shipseal import storage
from shipseal.scratch import new_scratch_path

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "shipseal.zip"
_ship_lock = threading.Lock()
_shipped = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("shipseal").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size.

    This applies to signing and verification, whose cost is largely independent of data size, and to streaming state.
    The count is one per core, or ``spark.sql.shuffle.partitions`` if that is explicitly set higher.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session already sets a limit.

    Requests and signatures are kilobytes each, and every Python worker of a task holds several copies of a batch
    (10,000 rows by default). The setting must be in effect at execution time, so it is left on the session.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "1m")


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("shipseal", resources.files("shipseal"))]
        while folders:
            prefix, folder = folders.pop()
            for item in folder.iterdir():
                if item.is_dir():
                    folders.append((f"{prefix}/{item.name}", item))
                elif item.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{item.name}", item.read_bytes())
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _shipped:
            path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
            storage.write_bytes(spark, path, _zip_sources())
            spark.sparkContext.addPyFile(path)
            _shipped.add(spark.sparkContext)
