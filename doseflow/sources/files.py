"""Scans and sinks: CSV and Parquet sources, stored tables, views and marts.

Outputs live in a fixed folder of the shared storage, so that later
applications find them. Each write adds a version in a folder of its own and the
newest complete version is the output; nothing is overwritten or deleted. A
folder that holds anything else is refused.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARK = "_doseflow_versions"  # marks a folder whose versions this library writes
_OWNED = "doseflow.output"  # the same for catalog tables


def _path(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself reaches them."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was completed, in name order."""
    location, fs = _path(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(location) or [])


def data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Every file at or below the paths that match, with its size and time of change.

    Two equal lists mean that nothing was added, removed or rewritten.
    """
    location, fs = _path(spark, pattern)
    found = []
    for top in fs.globStatus(location) or []:
        files = fs.listFiles(top.getPath(), True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return sorted(found)


def new_version(spark: SparkSession, path: str) -> str:
    """Location for the next version of the output at ``path``."""
    location, fs = _path(spark, path)
    mark, _ = _path(spark, f"{path}/{_MARK}")
    if not fs.exists(mark):
        if fs.exists(location):
            raise FileExistsError(f"{path} holds something else")
        fs.create(mark).close()
    return f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version of the output at ``path``, if there is one."""
    return (committed(spark, f"{path}/v*") or [None])[-1]


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the output at ``path`` and read it back."""
    version = new_version(df.sparkSession, path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs and streaming checkpoints go there, never to a machine-local
    temporary folder. The setting is required; a session that lacks it is
    refused rather than given a local default.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for outputs")
    return value.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """The folder for outputs and stream progress, the same for every application."""
    return f"{shared_dir(spark)}/doseflow"


def source_key(data_dir: str) -> str:
    """A short, stable name for a source folder, to keep per-source state apart."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header row.

    Types are inferred unless a schema is given; inference costs an extra pass
    over the files, so production jobs should pass the schema. Doubled quotes
    inside quoted fields are one quote, empty fields are NULL and ``inf`` /
    ``-inf`` read as infinities.
    """
    reader = spark.read.option("header", True).option("escape", '"').option(
        "positiveInf", "inf"
    ).option("negativeInf", "-inf").option("nanValue", "nan").option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_to_parquet(
    spark: SparkSession, src: str, dst: str, schema: StructType | None = None
) -> DataFrame:
    """Copy every row and column of CSV files to Parquet; returns the written table."""
    return save_parquet(csv_scan(spark, src, schema), dst)


def parquet_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Expose Parquet data under a name usable from SQL."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as a catalog table, replacing an earlier copy by this library."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        owned = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if _OWNED not in owned:
            raise ValueError(f"table {name} is not an output of this library")
    version = new_version(spark, path)
    df.write.parquet(version)
    # The table is external: dropping it forgets the name and keeps the files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}' TBLPROPERTIES ('{_OWNED}' = 'true')")
    return spark.table(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation that is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_parquet(df: DataFrame, name: str, path: str) -> DataFrame:
    """Publish a mart as Parquet and register its newest version under ``name``."""
    return materialize_view(save_parquet(df, path), name)


def read_mart(spark: SparkSession, name: str) -> DataFrame:
    """Load a published mart by name, whichever application published it."""
    for path in (f"{output_dir(spark)}/{name}", f"{output_dir(spark)}/{name}.parquet"):
        if version := latest_version(spark, path):
            return spark.read.parquet(version)
    if spark.catalog.tableExists(name):
        return spark.table(name)
    raise LookupError(f"mart {name!r} has not been published")
