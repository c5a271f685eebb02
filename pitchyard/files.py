"""Renaming and creating files in whatever store Spark writes to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as its own type."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = _at(spark, path)
    return store.exists(place)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Moves a folder to a name that isn't taken; raises if the store refuses."""
    store, place = _at(spark, source)
    if store.exists(_at(spark, target)[1]) or not store.rename(place, _at(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    store, place = _at(spark, folder)
    return [f.getPath().getName() for f in store.listStatus(place)]


def create_empty(spark: SparkSession, path: str) -> None:
    store, place = _at(spark, path)
    store.create(place, False).close()


def remove(spark: SparkSession, folder: str) -> None:
    store, place = _at(spark, folder)
    store.delete(place, True)


def size(spark: SparkSession, path: str) -> int:
    store, place = _at(spark, path)
    return store.getFileStatus(place).getLen()


def read_start(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """The first ``n_bytes`` of a file, unpacked if its name says that it is compressed."""
    store, place = _at(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark._jsc.hadoopConfiguration()).getCodec(place)
    stream = store.open(place)
    try:
        return bytes((codec.createInputStream(stream) if codec else stream).readNBytes(n_bytes))
    finally:
        stream.close()
