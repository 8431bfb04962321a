"""Group Parquet files by schema, reading only their footers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_list
from pyspark.sql.types import StructType

from graphsync.sources import files

# Maximum concurrent footer reads on the driver. Up to this many files, a Spark job is not worth the overhead.
MAX_PARALLEL_READS = 32


def group_paths_by_schema(
    spark: SparkSession, uris: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group the URIs from ``DataFrame.inputFiles`` by schema, converting them to paths that Spark can read.

    Schema inference runs a Spark job, so it is done once per distinct footer schema rather than once per file.
    """
    footer_schemas = (
        _read_footers_on_executors(spark, uris)
        if len(uris) > MAX_PARALLEL_READS
        else dict.fromkeys(uris)
    )
    unread_uris = [
        uri for uri, footer_schema in footer_schemas.items() if footer_schema is None
    ]
    paths_by_footer: dict[str, list[str]] = defaultdict(list)
    with ThreadPoolExecutor(MAX_PARALLEL_READS) as pool:
        footer_schemas.update(
            zip(
                unread_uris,
                pool.map(
                    lambda uri: files.read_footer_schema(spark, unquote(uri)),
                    unread_uris,
                ),
            )
        )
        for uri in sorted(uris):
            paths_by_footer[footer_schemas[uri]].append(files.escape_glob(unquote(uri)))
        schemas = list(
            pool.map(
                lambda group: spark.read.parquet(group[0]).schema,
                paths_by_footer.values(),
            )
        )
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for schema, group in zip(schemas, paths_by_footer.values()):
        paths_by_schema[schema] += group
    return paths_by_schema


def _read_footers_on_executors(
    spark: SparkSession, uris: Sequence[str]
) -> dict[str, str | None]:
    """Map each URI to its footer schema, or to None if pyarrow did not read it.

    Each distinct schema is collected to the driver only once, with the indices of its files.
    """

    def read_footer_schemas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footer_schemas = [None] * batch.num_rows
            try:
                for index, uri in enumerate(batch["uri"].to_pylist()):
                    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                    footer_schemas[index] = str(
                        list(pq.read_schema(path, filesystem=fs))
                    )
            except (OSError, ImportError, ValueError, pa.ArrowException):
                # Most likely only Spark has the credentials, so skip the remaining files in this batch.
                pass
            yield batch.append_column("layout", pa.array(footer_schemas, pa.string()))

    uris_df = spark.createDataFrame(
        pa.table({"uri": list(uris), "number": range(len(uris))})
    )
    schemas_df = uris_df.mapInArrow(
        read_footer_schemas, "uri string, number bigint, layout string"
    )
    groups = schemas_df.groupBy("layout").agg(collect_list("number")).collect()
    return {
        uris[index]: footer_schema
        for footer_schema, indices in groups
        for index in indices
    }
