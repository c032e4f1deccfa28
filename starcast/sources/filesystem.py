"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.tables import small_table

log = logging.getLogger(__name__)


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, path = resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``location`` of every input file of ``df``, including empty ones. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    locations = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        locations, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("location")


def list_hidden_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Return ``folder, file_name, length`` for non-empty files that Spark skips due to a leading underscore or dot."""
    rows = []
    for folder in dict.fromkeys(folders):
        fs, pattern = resolve_path(spark, f"{folder}/[_.]*")
        statuses = (
            status
            for status in fs.globStatus(pattern) or ()
            if status.isFile() and status.getLen()
        )
        if hidden_files := dict(
            sorted((status.getPath().getName(), status.getLen()) for status in statuses)
        ):
            log.warning(
                "%s holds files that are not read unless they are renamed: %s",
                folder,
                ", ".join(hidden_files),
            )
            rows += [(folder, *entry) for entry in hidden_files.items()]
    return small_table(spark, rows, "folder string, file_name string, length bigint")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, target_path = resolve_path(spark, location)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{location} was written by another job")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder
