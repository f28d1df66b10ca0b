"""The landing area of feed files, and the archive that processed files move to.

Layout: ``<landing>/drop_file=<name>/`` holds a landed file's content. The archive keeps it under
``<archive>/run_date=<date>/drop_file=<name>/attempt=<n>/``: a file that is processed again becomes
the next attempt, and readers take the last one.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _open(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark can open."""
    files, where = _open(spark, path)
    return files.exists(where)


def partition_path(spark: SparkSession, folder: str, **values: object) -> str:
    """The folder of one partition, values escaped as Spark does it."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return "/".join([folder, *[f"{c}={escape(str(v))}" for c, v in values.items()]])


def _values(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Partitions of ``column`` right below a folder: value and folder name."""
    files, where = _open(spark, folder)
    names = [x.getPath().getName() for x in files.listStatus(where)] if files.exists(where) else []
    return {unquote(n.split("=", 1)[1]): n for n in names if n.startswith(f"{column}=")}


def _attempts(spark: SparkSession, folder: str) -> list[int]:
    return sorted(map(int, _values(spark, folder, "attempt")))


def read_landed(spark: SparkSession, landing: str, archive: str, files: dict[str, object], schema: str,
                source: str = "parquet", **options: str) -> DataFrame:
    """Records of landed files (name: run date) with their drop_file, in any of Spark's file formats.

    A file that an interrupted run has already moved is read from its last attempt in the archive; one
    without records has no folder in either.
    """
    here, landed, moved = _values(spark, landing, "drop_file"), [], []
    archived_any = path_exists(spark, archive)
    for name, run_date in files.items():
        if name in here:
            landed.append(f"{landing}/{here[name]}")
        elif archived_any:
            archived = partition_path(spark, archive, run_date=run_date, drop_file=name)
            if attempts := _attempts(spark, archived):
                moved.append(f"{archived}/attempt={attempts[-1]}")
    rows = spark.createDataFrame([], schema)
    for base, paths in ((landing, landed), (archive, moved)):
        if paths:
            rows = rows.unionByName(spark.read.format(source).schema(schema).options(basePath=base, **options).load(paths).select(*rows.columns))
    return rows


def archive_landed(spark: SparkSession, landing: str, archive: str, drop_file: str, run_date: object) -> bool:
    """Move a processed file from landing to the archive; False when it isn't in landing (any more).

    The content is renamed, neither rewritten nor deleted, and never replaces an earlier attempt.
    Where a store copies in order to rename and stops halfway, the file is still in landing, and its
    next move becomes the attempt that readers take.
    """
    files, source = _open(spark, partition_path(spark, landing, drop_file=drop_file))
    if not files.exists(source):
        return False
    folder = partition_path(spark, archive, run_date=run_date, drop_file=drop_file)
    files.mkdirs(_open(spark, folder)[1])
    target = _open(spark, f"{folder}/attempt={max(_attempts(spark, folder), default=0) + 1}")[1]
    if not files.rename(source, target):
        raise OSError(f"{source} could not be moved to {target}")
    return True


def read_archive(spark: SparkSession, archive: str, schema: T.StructType | str, columns: Sequence[str]) -> DataFrame:
    """Archived records with their run_date and drop_file, each file from its last attempt."""
    if not path_exists(spark, archive):
        return spark.createDataFrame([], schema).select(*columns)
    rows = spark.read.schema(schema).parquet(archive)
    last = rows.groupBy("run_date", "drop_file").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["run_date", "drop_file", "attempt"], "left_semi").select(*columns)
