"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask secrets and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory described in
``plotmill.llm.queries``. All stages except the last return the columns of ``documents``. Extra
input columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plotmill.llm import byte_bpe, quality_rules
from plotmill.llm.decontamination import find_contamination
from plotmill.llm.jaccard_join import deduplicate_by_similarity
from plotmill.llm.queries import RANK_FILE, train_line_model, read_table
from plotmill.llm.secret_examples import generate_synthetic_findings
from plotmill.llm.secret_forest import SecretForest
from plotmill.llm.secret_scan import scan_secrets
from plotmill.llm.vocabularies import resolve_vocabulary_path
from plotmill.storage import new_folder_path, phases

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or mostly boilerplate."""
    return (
        quality_rules.evaluate_quality(docs, train_line_model(spark, sf_dir))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, from each cluster of near-duplicate documents.

    Documents are linked at 0.8 Jaccard similarity of 5-word shingles. Texts without words are kept.
    """
    return deduplicate_by_similarity(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    scanned_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return scanned_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    scanned_df = scan_secrets(
        docs, SecretForest.fit(generate_synthetic_findings(spark)), "source"
    )
    return scanned_df.withColumn(
        "n_chars", expr("if(n_secrets > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = byte_bpe.encode(
        docs, byte_bpe.ByteBpe.from_rank_file(resolve_vocabulary_path(RANK_FILE))
    )
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    The final output is kept in the shared directory; intermediate outputs are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_folder_path(spark, "corpus")
    *intermediate_stages, (_, final_stage) = STAGES
    with phases(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
