"""Prepare a raw corpus for training: drop toxic, duplicate and contaminated documents, redact secrets, tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but the last
preserve the input columns. Null and empty texts count as duplicates of each other, so one of them is kept,
with no tokens. Repeated rows are also deduplicated to a single copy. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.folders import (
    children,
    new_temp_path,
    scratch_scope,
    write_and_reload,
    storing_result,
)
from barsignal.llm import decontamination, pieces, secret_scan, simhash, toxicity
from barsignal.llm.batches import temp_column_name
from barsignal.llm.tables import read_table, ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``data_dir`` and drop the documents it flags."""
    model = toxicity.train_on_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return toxicity.drop_toxic(ensure_parallelism(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (four-word shingles, Hamming distance <= 4), keeping the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs),
        simhash.SimHashSettings(shingle_words=4, max_distance=4),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that overlap with the benchmark in ``data_dir``."""
    return decontamination.decontaminate(
        ensure_parallelism(docs), read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``, if present, for the changed texts."""
    original_text_column = temp_column_name()
    redacted_df = secret_scan.redact_secrets(
        ensure_parallelism(docs).withColumn(original_text_column, F.col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("text") != F.col(original_text_column), F.length("text")
        ).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(original_text_column)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids`` and ``n_tokens`` columns, overwriting them if they already exist."""
    return pieces.encode(ensure_parallelism(docs)).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet.

    Each intermediate output is deleted once the next is written. The final output is kept as a new table
    at ``output_path``, or in the shared directory by default.
    """

    def run_stages(n_stages: int) -> DataFrame:
        docs = (
            storing_result(run_stages)(n_stages - 1)
            if n_stages > 1
            else read_table(spark, data_dir, "documents")
        )
        _, stage = STAGES[n_stages - 1]
        return stage(spark, docs, data_dir)

    with scratch_scope():
        return write_and_reload(
            run_stages(len(STAGES)),
            output_path or new_temp_path(spark, "corpus-tokens"),
        )


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out", help="where to write; an existing table is never overwritten"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if children(spark, args.out):
        parser.error(f"{args.out} already holds files; choose a new folder")
    run(spark, args.data_dir, args.out).selectExpr(
        "count(*) AS n_documents", "sum(n_tokens) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
