"""Storage for intermediate results and versioned job outputs.

Intermediate results are written to the shared ``spark.checkpoint.dir`` folder, so they survive executor loss.
Each gets a unique subfolder, which is deleted when no longer needed, or at process exit at the latest.

Outputs are never overwritten in place. Each write creates a numbered version that becomes visible only once
its commit marker exists, and readers use the latest committed version. As a result, reruns replace the output
atomically, interrupted runs leave the previous version readable, and a table can be rebuilt from itself.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from staylens.session import SMALL_ARROW_BATCH_CONF, with_settings

# Computes a DataFrame once and returns a DataFrame backed by the stored result.
Materialiser = Callable[[DataFrame], DataFrame]

_COMPLETE = "_COMPLETE"
_STAGING_CONF = SMALL_ARROW_BATCH_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shared_folder_lock = threading.Lock()
_active_materialiser: ContextVar[Materialiser | None] = ContextVar(
    "working_store", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; a local session may leave that unset."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            fs, path = _get_fs_and_path(spark, configured_dir)
            if current_dir is None or not current_dir.startswith(
                f"{fs.makeQualified(path)}/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            temp_dir = tempfile.mkdtemp(prefix="staylens-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a Parquet staging table in the shared folder, kept until process exit.

    Unlike a checkpoint, the table is compressed, columnar and gives Spark accurate size statistics. Upstream
    shuffle files are deleted immediately, so a chain of large steps only needs disk space for one step.
    Inside ``working_tables``, the table is deleted when that context exits.
    """
    return (_active_materialiser.get() or _stage_until_exit)(rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Scope the tables staged by this thread to the context, deleting them on exit.

    Yields the enclosing scope's ``stage`` function, for results that must outlive the context.
    """
    outer_materialiser = _active_materialiser.get() or _stage_until_exit
    with temporary_tables(spark) as materialiser:
        token = _active_materialiser.set(materialiser)
        try:
            yield outer_materialiser
        finally:
            _active_materialiser.reset(token)


def set_aside(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a staging table when inside ``working_tables``, otherwise as a checkpoint."""
    return (_active_materialiser.get() or materialise)(rows)


def _stage_until_exit(rows: DataFrame) -> DataFrame:
    folder = scratch_folder(rows.sparkSession)
    atexit.register(_remove_scratch, *_get_fs_and_path(rows.sparkSession, folder))
    return _write_and_read(rows, folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    folder = scratch_folder(spark)
    try:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        _remove_scratch(*_get_fs_and_path(spark, folder))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with with_settings(spark, _STAGING_CONF):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def _remove_scratch(files, path) -> None:
    # Best-effort cleanup: the JVM may have shut down, and a leftover folder must not fail a completed job.
    with suppress(Py4JError, ConnectionError):
        files.delete(path, True)


def list_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each committed version number in ``folder`` to its path, in ascending order."""
    paths = _list_committed_paths(spark, f"{folder}/v{'[0-9]' * 8}")
    return {int(path.split("/")[-2][1:]): path for path in paths}


def find_version(spark: SparkSession, folder: str, version: int) -> str | None:
    """Return the committed path of ``version``, or None. Lists only that version's write attempts."""
    return max(_list_committed_paths(spark, f"{folder}/v{version:08d}"), default=None)


def write_version(
    spark: SparkSession, folder: str, version: int, write: Callable[[str], None]
) -> str:
    """Write and commit ``version`` using ``write``, unless it is already committed. Return its path."""
    if committed_path := find_version(spark, folder, version):
        return committed_path
    path = f"{folder}/v{version:08d}/{uuid.uuid4().hex[:8]}"
    write(path)
    write_file(spark, f"{path}/{_COMPLETE}", "")
    return path


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Call ``write`` with the path for the next version of ``folder``, commit it and return the path."""
    return write_version(
        spark, folder, max(list_versions(spark, folder), default=0) + 1, write
    )


def resolve_current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version, or ``location`` itself if there is none."""
    versions = list_versions(spark, location)
    return versions[max(versions)] if versions else location


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def write_file(spark: SparkSession, location: str, content: str) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content.encode())


def rename_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder. Return False if ``source`` does not exist."""
    fs, path = _get_fs_and_path(spark, source)
    if not fs.exists(path):
        return False
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")
    return True


def _list_committed_paths(spark: SparkSession, version_glob: str) -> list[str]:
    fs, pattern = _get_fs_and_path(spark, f"{version_glob}/*/{_COMPLETE}")
    return sorted(
        str(marker.getPath().getParent()) for marker in fs.globStatus(pattern) or []
    )


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for ``location``, to support any storage backend Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
