"""How texts reach NumPy code in tasks: as UTF-8 bytes, in chunks of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsignal.functions.sql import quoted
from barsignal.llm.arrays import lengths_to_offsets
from barsignal.llm.shipping import ship_library

#: Takes the UTF-8 bytes of some texts, and returns per result column a value for each text.
Kernel = Callable[[list[bytes]], Sequence]

CHUNK_BYTES = 1 << 19
_MAX_CHUNK_ROWS = 8192
_MAX_PENDING_COUNTS = 1_000_000


def text_to_bytes(text_col: str) -> Column:
    """A text column as UTF-8 bytes, with null as empty."""
    return F.expr(f"coalesce(binary(string({quoted(text_col)})), X'')")


def document_key(id_col: str, text_col: str) -> Column:
    """A struct that is never null, tells documents apart and sorts them by id, null ids last."""
    doc_id = f"bigint({quoted(id_col)})"
    return F.struct(
        F.expr(f"coalesce({doc_id}, {2**63 - 1})").alias("doc"),
        F.xxhash64(F.expr(doc_id), text_to_bytes(text_col)).alias("digest"),
    )


def temp_column_name() -> str:
    """A name for a working column, which no column of the caller's has."""
    return f"_{uuid.uuid4().hex}"


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of rows with at most so many bytes; a longer text has a slice of its own."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))
    start = 0
    while start < len(texts):
        fitting = (
            int(offsets.searchsorted(offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(fitting, start + 1), start + _MAX_CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    schema: str,
    kernel: Kernel,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which the kernel computes from the texts. Only texts leave the JVM."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def for_chunk(texts: pa.Array) -> pa.Array:
        columns = kernel(texts.to_pylist())
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(result_type)
    def for_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [for_chunk(texts[rows]) for rows in chunks(texts, chunk_bytes)]
        )

    # Unless told otherwise, the optimiser copies the call into any filter on its result and runs it twice.
    result = temp_column_name()
    annotated = ship_library(docs).withColumn(
        result, for_batch.asNondeterministic()(text_to_bytes(text_col))
    )
    return annotated.withColumns(
        {name: F.col(result)[name] for name in result_type.names}
    ).drop(result)


def rewrite_texts(
    docs: DataFrame, text_col: str, new_texts: Callable[[list[bytes]], list[str | None]]
) -> DataFrame:
    """Replace the texts for which a function gives a new one. Only those travel back to the JVM."""
    new = temp_column_name()
    annotated = add_text_columns(
        docs, text_col, f"{new} string", lambda texts: [new_texts(texts)]
    )
    return annotated.withColumn(
        text_col, F.expr(f"coalesce({new}, string({quoted(text_col)}))")
    ).drop(new)


def preaggregate_counts(
    counts: Iterable[pa.Table], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Add up a task's column ``n`` by key as far as bounded memory allows, so that few rows leave it."""

    def total(tables: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return summed.rename_columns({"n_sum": "n"})

    pending = []
    for table in counts:
        pending.append(table)
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            pending = [total(pending)]
            if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from total(pending).to_batches()
