"""Scratch directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Fetch all paths as a single string, since every JVM call is a round trip.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ManagedDirectory:
    """A directory created and owned by this object. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        create_directory(spark, path)
        self._spark, self.path = spark, path

    def write_text(self, filename: str, text: str) -> None:
        """Write a small text file to the directory."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{filename}"
        )
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raises FileExistsError if the path exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return get_qualified_uri(spark, path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so other tools resolve it the same way as Spark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='keystride-')}"


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root. Paths from one Spark application share a parent directory."""
    app_dir = f"{get_scratch_root(spark).rstrip('/')}/keystride-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_directory(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a directory under the scratch root and delete it on exit."""
    temp_dir = ManagedDirectory(spark, generate_scratch_path(spark, label))
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new directory on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss and, unlike a checkpoint,
    preserves column pruning and predicate pushdown for downstream reads.
    """
    spark = df.sparkSession
    path = path or generate_scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
