"""Small metadata files on the cluster file system, through Hadoop's FileSystem.

Only table descriptions and folder listings pass through here; table data is
always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath))


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file only if it is absent; False when it already exists."""
    fs, jpath = _path(spark, path)
    if fs.exists(jpath):
        return False
    try:
        stream = fs.create(jpath, False)
    except Exception as err:  # another writer created it first
        if fs.exists(jpath):
            return False
        raise err
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold data, sorted."""
    fs, jpath = _path(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        if status.isDirectory():
            name = status.getPath().getName()
            if not name.startswith((".", "_")):
                names.append(name)
    return sorted(names)
