"""Helpers for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from itertools import combinations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_control_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small control file, or an empty string if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_control_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or replace a small control file. Readers never see a partial write."""
    temp_location = f"{location}.draft"
    file_system, path = resolve_hadoop_path(spark, temp_location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    replace_file(spark, temp_location, location)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` over ``target``, atomically if the file system supports it."""
    hadoop, (file_system, path) = spark._jvm.org.apache.hadoop.fs, resolve_hadoop_path(
        spark, target
    )
    file_system.mkdirs(path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(hadoop.Path(source), path, options)


def require_disjoint_paths(spark: SparkSession, **locations: str) -> None:
    """Raise if any two locations are equal or nested, since a write would destroy input data."""
    folders = {
        name: qualify_path(spark, location) for name, location in locations.items()
    }
    for (name, folder), (other_name, other) in combinations(folders.items(), 2):
        if folder.startswith(other) or other.startswith(folder):
            raise ValueError(
                f"the {name} and {other_name} locations overlap: {folder} and {other}"
            )


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder path: absolute, with a scheme and a trailing slash."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString().rstrip("/") + "/"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
