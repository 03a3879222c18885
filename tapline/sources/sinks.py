"""Sinks and read-backs for feature tables and reports.

Job outputs go under a folder the caller names; jobs that only receive a
session put them under the shared checkpoint folder of the cluster
(``spark.checkpoint.dir``), never in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.schemas import FEATURE_SCHEMA

# Timestamps are written and read with date and time to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NO_TEXT = "\u0000"  # stands for null while reading; CSV text can't hold it
# A file whose fields may hold line breaks is read by one task, so files stay of a size for one.
ROWS_PER_FILE = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``; when the session has none, one is
    set under the session's warehouse folder, the shared table location.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_tapline_checkpoints")
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A job's default output location: under the shared folder, apart for each data folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return "/".join([shared_dir(spark), "tapline-output", key, *parts])


def kept_table(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written as Parquet under the shared folder, in partitions ``by`` some columns, and read back.

    Every later use sees the same rows, also where ``df`` draws them anew, and none of them repeats the work behind it.
    """
    path = f"{shared_dir(df.sparkSession)}/tapline-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_writer: bool = False) -> None:
    """A folder of CSV part files with a header, replacing earlier output.

    ``single_writer=True`` shuffles into one task first so the folder holds
    one part file, however many rows there are; the rows upstream are still
    computed in parallel.
    """
    out = df.repartition(1) if single_writer else df
    (out.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("maxRecordsPerFile", 0 if single_writer else ROWS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = FEATURE_SCHEMA, line_sep: str = "\n") -> DataFrame:
    """A CSV file or folder with a header, read back under a declared schema.

    An empty field is null, and a quoted empty one is empty text. Quoted fields may hold line breaks.
    """
    return (spark.read.option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("nullValue", NO_TEXT).option("multiLine", True).option("lineSep", line_sep)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(conf), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    _, fs, place = _fs(spark, path)
    return fs.exists(place)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in the same run."""
    _, fs, place = _fs(spark, path)
    fs.delete(place, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly under a folder; none if it doesn't exist."""
    _, fs, place = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def export_csv_file(df: DataFrame, path: str) -> str:
    """Write exactly one CSV file at ``path`` (header, no index), replacing an earlier file.

    The rows are written by one task into a fresh staging folder beside the
    target, the part file is renamed onto the target, and the staging folder
    (made by this call) is removed. One task writes the file and one reads it
    back, so tables that need neither are faster in :func:`write_csv` folders.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    write_csv(df, staging, single_writer=True)
    jvm, fs, target = _fs(spark, path)
    parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    fc.rename(parts[0], target, rename_opts)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return path


def write_json_record(df: DataFrame, path: str) -> None:
    """A small record frame as JSON lines, replacing earlier output."""
    (df.repartition(1).write.mode("overwrite").option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Report lines ``(line_no, line)`` as one text file in line order, replacing earlier output."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))


def metadata_record(summary: DataFrame) -> DataFrame:
    """``{created_at, dataset_info}`` with the summary row nested under dataset_info."""
    return summary.select(F.localtimestamp().alias("created_at"),
                          F.struct(*summary.columns).alias("dataset_info"))
