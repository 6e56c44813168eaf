"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Large
outputs are reported as SHA-256 digests, which can be used to compare runs.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plotmill.llm import byte_bpe, perplexity, quality_rules, warc
from plotmill.llm.batches import Columns, with_arrow_columns
from plotmill.llm.decontamination import find_contamination
from plotmill.llm.jaccard_join import assign_similarity_classes
from plotmill.llm.license_scan import scan_licenses
from plotmill.llm.line_crf import LineCrf
from plotmill.llm.secret_examples import generate_synthetic_findings
from plotmill.llm.secret_forest import SecretForest
from plotmill.llm.secret_scan import scan_secrets
from plotmill.llm.substring_dedup import remove_duplicate_spans
from plotmill.llm.token_counts import UnigramCounter, count_tokens
from plotmill.llm.vocabularies import resolve_vocabulary_path
from plotmill.operators.joins import broadcast_if_small
from plotmill.queries import RUN_TIME
from plotmill.storage import checkpoint, phases

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def train_line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the content line classifier on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.fit_line_model(quality_rules.build_line_examples(docs, labels))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents, returning word counts and a digest of each remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=50
    )
    normalized_text_sql = r"trim(regexp_replace(coalesce(text, ''), r'[\t-\r ](?:[\t-\r ]+|(?<! ))', ' '))"
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_sql}, 256) AS kept_sha256",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, in matched words and items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 0.9 Jaccard similarity on 3-word shingles."""
    clusters = assign_similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of the token ids and decoded text."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(resolve_vocabulary_path(RANK_FILE))
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def compute_digests(id_lists: pa.ListArray) -> Columns:
        ids = id_lists.values.to_numpy().view("<u4")
        packed = (
            ids[start:end] for start, end in pairwise(id_lists.offsets.to_pylist())
        )
        decoded = broadcast_tokenizer.value.decode(id_lists).to_pylist()
        return [
            [hashlib.sha256(value).hexdigest() for value in values]
            for values in (packed, decoded)
        ]

    return with_arrow_columns(
        encoded,
        compute_digests,
        "ids_sha256 string, decoded_sha256 string",
        "token_ids",
    ).selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "ids_sha256", "decoded_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    counter = UnigramCounter.from_file(resolve_vocabulary_path(PIECE_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of the credentials in each document, and a digest of its masked text."""
    forest = SecretForest.fit(generate_synthetic_findings(spark))
    return scan_secrets(
        read_table(spark, data_dir, "documents"), forest, "source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "n_secrets",
        "secrets",
        "sha2(text, 256) AS masked_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive category and the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base quality metrics, fraction of words in content lines, and ``kept`` flag."""
    return quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), train_line_model(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using models trained on documents labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    return perplexity.classify(
        docs, docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    ).drop("variant")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's record metadata and payload digest."""
    with phases(spark) as scratch:
        warc_dir = scratch.new_path()
        warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir, RUN_TIME)
        records = warc.read_warc(spark, warc_dir, scratch).selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "refers_to",
        )
        return checkpoint(records)
