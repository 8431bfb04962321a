"""File utilities for any Hadoop-compatible file system, using Spark's credentials."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

# Write options for tables that store a full request in each row. Spark reads up to 4,096 rows of a row
# group at once, so default-sized row groups of such rows would not fit in a task's memory.
WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "10",
}
# Write options for tables that are mostly names and hexadecimal ids, which the default codec compresses poorly.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


def read_tables(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files or folders with an explicit schema. Return an empty DataFrame if there are no paths."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # Avoid null literals: Spark would constant-fold them into downstream join conditions, which then look like cross joins.
    return (
        spark.range(0)
        .select(from_json(col("id").cast("string"), schema).alias("row"))
        .select("row.*")
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_footer_schema(spark: SparkSession, path: str) -> str:
    """Read the schema from a Parquet file's footer as a string, without running a Spark job."""
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    metadata_filter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path, metadata_filter
    )
    return footer.getFileMetaData().getSchema().getFields().toString()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
