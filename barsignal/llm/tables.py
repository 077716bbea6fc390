"""Readers for the corpus tables, each stored at ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a single Parquet file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use all cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism)
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a vocabulary's path, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
