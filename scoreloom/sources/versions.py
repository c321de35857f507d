"""Atomic, versioned publishing of job output.

A job writes to a new subfolder of its output location, then commits a manifest under ``_versions``
that lists the subfolders in the current version. A rerun therefore replaces the output atomically,
and an interrupted run leaves it unchanged. Files from previous runs are never deleted: cleanup of
superseded subfolders is left to the storage retention policy.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom.sources import storage


def resolve_output_location(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a new work folder named after the job."""
    return output or storage.create_work_folder(spark, job_name)


def _read_latest_version(spark: SparkSession, location: str) -> tuple[int, list[str]]:
    storage.require_literal_path(location)
    version = storage.find_last_file_name(spark, f"{location}/_versions/[0-9]*")
    if version is None:
        return 0, []
    return (
        int(version),
        storage.read_text(spark, f"{location}/_versions/{version}").split(),
    )


@contextmanager
def publish(
    spark: SparkSession, location: str, partitions: Collection[str] | None = None
) -> Iterator[str]:
    """Yield a new folder and commit it as the current version if the ``with`` block succeeds.

    With ``partitions``, the output is a set of partition folders. The named partitions are replaced
    by the newly written data, and the rest are retained in place. Concurrent writers to the same
    location are not supported.
    """
    latest_version, previous_entries = _read_latest_version(spark, location)
    version = f"{latest_version + 1:08d}"
    with storage.new_folder(spark, location, f"v{version}", keep=True) as folder:
        yield folder
    entries = [_basename(folder)]
    if partitions is not None:
        written_partitions = storage.list_names(spark, f"{folder}/*=*")
        entries = [
            f"{_basename(folder)}/{partition}" for partition in written_partitions
        ]
        entries += [
            entry for entry in previous_entries if _basename(entry) not in partitions
        ]
    storage.create_text_file(
        spark, f"{location}/_versions/{version}", "\n".join(entries) + "\n"
    )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def list_published_folders(
    spark: SparkSession, location: str, partitions: Collection[str] | None = None
) -> list[str]:
    """List the current version's folders, optionally by partition. Empty before the first run."""
    _, entries = _read_latest_version(spark, location)
    selected = [
        entry
        for entry in entries
        if partitions is None or _basename(entry) in partitions
    ]
    return [f"{location}/{entry}" for entry in selected]


def get_current_folder(spark: SparkSession, location: str) -> str:
    """Return the output folder of the latest successful run."""
    folders = list_published_folders(spark, location)
    if not folders:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return folders[-1]


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List folders of superseded or aborted runs for a retention job, excluding running jobs."""
    latest_version, current_entries = _read_latest_version(spark, location)
    versions = storage.list_names(spark, f"{location}/v{'[0-9]' * 8}-*")
    in_use = {entry.partition("/")[0] for entry in current_entries}
    stale = [
        name
        for name in versions
        if name not in in_use and name < f"v{latest_version + 1:08d}"
    ]
    for version in sorted(in_use - set(current_entries)):
        partitions = {
            f"{version}/{name}"
            for name in storage.list_names(spark, f"{location}/{version}/*=*")
        }
        stale += sorted(partitions - set(current_entries))
    return [f"{location}/{name}" for name in stale]


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Atomically replace the Parquet table at a location and return the stored rows."""
    with publish(df.sparkSession, location) as folder:
        return storage.save_table(df, folder)


def read_published(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the Parquet table published at a location. The result is empty before the first run."""
    return storage.read_folders(spark, list_published_folders(spark, location), schema)
