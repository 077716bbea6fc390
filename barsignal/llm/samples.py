"""Size-bounded text sampling for fitting small models."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.small_tables import create_small_df


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct rows in hash order, up to ``max_rows`` rows and ``max_bytes`` bytes of ``text``.

    The sample is independent of partitioning. Rows are selected by hash and size alone, so only the
    sampled texts are transferred. A text that exceeds the remaining budget is skipped, never truncated.
    """
    hashed = df.withColumn("lot", F.xxhash64(*df.columns))
    sizes = (
        hashed.groupBy("lot")
        .agg(F.max(F.octet_length("text")))
        .orderBy("lot")
        .take(max_rows)
    )
    sampled_hashes = []
    for row_hash, size in sizes:
        if size <= max_bytes:
            sampled_hashes.append((row_hash,))
            max_bytes -= size
    sample_keys = F.broadcast(
        create_small_df(df.sparkSession, sampled_hashes, "lot bigint")
    )
    return (
        hashed.join(sample_keys, "lot", "semi")
        .distinct()
        .toArrow()
        .sort_by("lot")
        .drop_columns("lot")
    )
