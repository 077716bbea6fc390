"""Queries that run each operator over a full table with production settings. Each takes ``(spark, data_dir)``.

Where an operator returns long texts or arrays, the report contains their counts and SHA-256 digests, so that
two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.folders import storing_result
from barsignal.llm import (
    decontamination,
    language_id,
    neighbours,
    personal_data,
    pieces,
    pseudo_likelihood,
    repeats,
    secret_scan,
    simhash,
    toxicity,
)
from barsignal.llm.personal_data_examples import generate_synthetic_examples
from barsignal.llm.tables import read_documents, read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with the benchmark, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "longest_match.n_words AS match_words",
        "longest_match.doc_word AS match_doc_word",
        "longest_match.item_id AS match_item_id",
        "longest_match.item_word AS match_item_word",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and a digest of the remaining text."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _fold_id(4) == 2)
    predictions = language_id.identify_languages(
        docs, language_id.train_filters(docs.where("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = pieces.encode(read_documents(spark, data_dir), verify=True)
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern-matched PII counts by kind, and all spans including the tagger's."""
    docs = read_documents(spark, data_dir)
    tagger = personal_data.train_tagger(
        generate_synthetic_examples(read_table(spark, data_dir, "documents"))
    )
    kinds = tuple(dict.fromkeys(personal_data.PATTERN_KINDS + tagger.kinds))
    detections = personal_data.find_pii(docs, tagger)
    return _build_span_report(
        detections,
        "personal_spans",
        personal_data.PATTERN_KINDS,
        kinds,
        order=("rank", "start"),
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern-matched secret counts by kind, and all spans including other random strings."""
    detections = secret_scan.find_secrets(read_documents(spark, data_dir))
    kinds = (*secret_scan.PATTERN_KINDS, secret_scan.RANDOM_KIND)
    return _build_span_report(
        detections,
        "secret_spans",
        secret_scan.PATTERN_KINDS,
        kinds,
        order=("start", "rank"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and toxic spans, excluding the held-out labels from training."""
    is_held_out = _fold_id(5) == 0
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = toxicity.train_on_documents(
        read_table(spark, data_dir, "documents"), labels
    )
    scored = toxicity.score_toxicity(read_documents(spark, data_dir), model).withColumn(
        "held_out", is_held_out
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "array_join(transform(toxic_spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


@storing_result
def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked-word model trained on the whole corpus."""
    docs = read_documents(spark, data_dir)
    scored = pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_model(docs), keep_text=False
    )
    return scored.select(
        "doc_id", "n_words", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _build_span_report(
    docs: DataFrame,
    spans_col: str,
    pattern_kinds: tuple[str, ...],
    kinds: tuple[str, ...],
    order: tuple[str, str],
) -> DataFrame:
    """Report counts and a digest of the pattern-matched spans, plus all spans as a string.

    A span's sort rank is the position of its kind in ``kinds``.
    """

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "rank": F.array_position(F.lit(list(kinds)), span["kind"]),
            "start": span["start"],
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[name].alias(name) for name in order),
            span["end"].alias("end"),
            label.alias("label"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["label"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(spans_col, lambda span: span["by_pattern"])
    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        digest,
        format_spans(F.col(spans_col)).alias("spans"),
    )
