"""File-system helpers over Hadoop's FileSystem, so paths may be on any
cluster file system Spark can read."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def subdirs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the folders directly under ``path``, by name."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    out = [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(out)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True once a Spark write into ``folder`` has committed (``_SUCCESS`` exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``, by name."""
    fs, p = _path(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file; False, with nothing written, where one of that name exists."""
    fs, p = _path(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName() or fs.exists(p):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small file."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
