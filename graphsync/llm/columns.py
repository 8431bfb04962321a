"""Words, and the column helpers that the text operators share."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A run of anything but ASCII white space.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of digits, small ASCII letters and characters beyond ASCII.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A plain word, whether or not A to Z have been lowered. The separators are listed one by one: the JVM then looks each
# character up in one table, whereas it tries ranges in turn, at several times the cost.
CASED_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_PLAIN_BYTES_TABLE = re.sub(rb"[^0-9a-z\x80-\xFF]", b" ", bytes(range(256)).lower())


def coalesce_text(column: Column | str) -> Column:
    """A text column in which null is the empty text."""
    return coalesce(
        (col(column) if isinstance(column, str) else column).cast("string"), lit("")
    )


def tokenize_whitespace(text: Column | str) -> Column:
    """The words between white space, as they are written."""
    return regexp_extract_all(coalesce_text(text), lit(WHITESPACE_WORD_PATTERN), 0)


def tokenize_plain(text: Column | str) -> Column:
    """The words between white space and ASCII punctuation, with A to Z in lower case."""
    lowered = translate(
        coalesce_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(CASED_WORD_PATTERN), 0)


def split_plain_words(text: bytes) -> list[bytes]:
    """``plain_words`` inside a task."""
    return text.translate(_PLAIN_BYTES_TABLE).split()


def row_key(key: str, text: str) -> Column:
    """A number that is never null, and tells apart rows that share a key but not a text."""
    return xxhash64(key, coalesce_text(text))


def apply_text_udf(
    function: Callable[[bytes], object], result: str, text: Column | str
) -> Column:
    """``function`` of each text's UTF-8 bytes, run on Arrow batches. ``result`` is its type in DDL."""
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    return apply(coalesce_text(text).cast("binary"))


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``size`` bytes in ``column``. No row is cut, however long it is."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def build_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(table: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns. They replace columns of the same names."""
    holder = temp_column_name()
    held = table.withColumn(holder, fields)
    return held.withColumns(
        {name: col(holder)[name] for name in held.schema[holder].dataType.names}
    ).drop(holder)
