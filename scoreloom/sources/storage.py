"""Utilities for the cluster's shared file system, including work folders and scratch tables."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.schemas import TEXT, build_schema
from scoreloom.session import temporary_settings
from scoreloom.sources.literals import from_columns, from_records

Materializer = Callable[[DataFrame], DataFrame]

_LOCAL_WORK_DIR_KEY = "spark.scoreloom.localWorkDir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_glob_pattern(path: str) -> bool:
    """Return whether Spark interprets the path as a glob pattern."""
    return bool(set(path) & set("*?[]{}\\"))


def require_literal_path(path: str) -> None:
    """Reject a path that Spark would treat as a literal on write but as a glob pattern on read."""
    if is_glob_pattern(path):
        raise ValueError(f"Spark would read {path!r} as a glob pattern")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that any node can open the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a ``get_qualified_uri`` URI, for use in tasks."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    return [match.getPath().getName() for match in _glob_status(spark, pattern)]


def find_empty_files(scan_df: DataFrame) -> DataFrame | None:
    """Return the ``path`` of each zero-byte file, which a ``binaryFile`` scan lists but skips."""
    spark = scan_df.sparkSession
    input_files = scan_df._jdf.inputFiles()
    if len(input_files) == scan_df.count():
        return None
    uris = (
        spark._jvm.scala.Predef.genericWrapArray(input_files).mkString(" ").split(" ")
    )
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in uris]
    all_files_df = from_columns(
        spark, {"uri": uris, "path": paths}, build_schema(uri=TEXT, path=TEXT)
    )
    return all_files_df.join(
        scan_df.select(F.input_file_name().alias("uri")), "uri", "anti"
    ).drop("uri")


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name, in sort order, that matches a glob pattern."""
    matches = _glob_status(spark, pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    return f"{_get_work_root(spark)}/{name}-{uuid.uuid4().hex}"


def _get_work_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return f"{root.rstrip('/')}/scoreloom"
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not spark.conf.get(_LOCAL_WORK_DIR_KEY, None):
        spark.conf.set(_LOCAL_WORK_DIR_KEY, tempfile.mkdtemp(prefix="scoreloom-"))
    return spark.conf.get(_LOCAL_WORK_DIR_KEY)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet data from the folders, or return an empty DataFrame if none are given."""
    if not folders:
        return from_records(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by the written files."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in a work folder so that it is computed only once.

    Unlike a cache, the files survive executor loss. They also give the optimizer accurate size
    statistics for choosing broadcast joins. They persist as long as the checkpoint folder does,
    since a lazy result may depend on them; use ``scratch_tables`` when that is not needed.
    """
    return save_table(df, create_work_folder(df.sparkSession, name))


@contextmanager
def new_folder(
    spark: SparkSession, parent: str, prefix: str, keep: bool
) -> Iterator[str]:
    """Yield a unique, unused path under ``parent`` for the caller to write to.

    The folder is deleted on exit unless ``keep`` is set and no exception was raised. This is the
    only place where the library deletes anything.
    """
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    succeeded = False
    try:
        yield folder
        succeeded = True
    finally:
        if not (keep and succeeded):
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield an empty, hidden folder under ``parent`` that is deleted on exit."""
    with new_folder(spark, parent, "_scratch", keep=False) as folder:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        yield folder


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted on exit.

    Spark cleans up each table's shuffle files after the write, since they are no longer needed.
    """
    with scratch_folder(spark, _get_work_root(spark)) as folder:

        def materialize_scratch(df: DataFrame) -> DataFrame:
            with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
                return save_table(df, f"{folder}/{uuid.uuid4().hex}")

        yield materialize_scratch
