"""Reading input tables and writing mart tables as Parquet.

Every function takes explicit paths. Published tables are never overwritten: each run writes
a new folder, which readers see once it is complete, so jobs that run at the same time don't
disturb each other and a reader keeps the version that it started with. Runs that are no
longer needed can be removed by age, as the storage's expiry rules do.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Surrogate keys are hex text, which this codec stores in half the space of Spark's default.
CODEC = "zstd"


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` inputs."""
    return spark.read.parquet(table_path(data_dir, name + ".parquet"))


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` under ``root`` with ``df``; returns its path."""
    path = table_path(root, name)
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def new_run() -> str:
    """Name of a new run's folder; names sort by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:8]


def latest_run(spark: SparkSession, folder: str, mark: str = "_SUCCESS") -> str | None:
    """Path of the newest complete run below ``folder``; complete runs hold ``mark``."""
    hpath, fs = _hadoop_fs(spark, folder)
    runs = sorted((s.getPath().toString() for s in fs.listStatus(hpath)), reverse=True) if fs.exists(hpath) else []
    return next((r for r in runs if fs.exists(_hadoop_fs(spark, table_path(r, mark))[0])), None)


def mark_complete(spark: SparkSession, run: str, mark: str) -> None:
    """Publish the run in one step, by making the folder ``mark`` in it."""
    hpath, fs = _hadoop_fs(spark, table_path(run, mark))
    fs.mkdirs(hpath)


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the newest run of table ``name`` under ``root``; returns it read back."""
    path = table_path(table_path(root, name), new_run())
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for SQL users without storing a copy."""
    df.createOrReplaceTempView(name)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def warehouse_root(spark: SparkSession, *parts: str) -> str:
    """Folder for tables this library writes: ``starmart.warehouse.dir`` if set, else
    ``<spark.sql.warehouse.dir>/starmart``, with ``parts`` appended."""
    root = spark.conf.get("starmart.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starmart"
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts if p])


def input_tag(data_dir: str) -> str:
    """Name of an input folder and a digest of its whole path, used to keep outputs of
    different inputs apart."""
    path = data_dir.rstrip("/")
    return f"{os.path.basename(path) or 'input'}-{hashlib.md5(path.encode()).hexdigest()[:8]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def file_versions(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, length and modification time of every file under ``paths``, as one text each.
    Reads file metadata only."""
    entries = []
    for p in paths:
        hpath, fs = _hadoop_fs(spark, p)
        if not fs.exists(hpath):
            entries.append(f"{p}|missing")
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return sorted(entries)


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """MD5 of ``file_versions``: changes whenever an input file is added, removed or rewritten."""
    return hashlib.md5("\n".join(file_versions(spark, paths)).encode()).hexdigest()

