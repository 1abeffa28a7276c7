"""Files on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; nothing is read."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def replace_file(spark: SparkSession, written: str, target: str) -> None:
    """Move the one part file of the folder ``written`` to ``target``, in one step.

    An earlier file of that name is replaced. ``written`` must be a folder that the caller has
    just made; it is removed.
    """
    fs = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    folder = fs.Path(written)
    system = folder.getFileSystem(conf)
    part = next(f.getPath() for f in system.listStatus(folder) if f.getPath().getName().startswith("part-"))
    overwrite = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(part.toUri(), conf).rename(part, system.makeQualified(fs.Path(target)), overwrite)
    system.delete(folder, True)
