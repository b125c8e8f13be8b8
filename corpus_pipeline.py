"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the
last return unmodified input rows and preserve the input schema. Null text is treated as empty, long
text is never truncated, and empty input produces empty output. Duplicate rows are treated
identically in every stage except exact dedup, which keeps only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendamart.llm.bpe import encode_runs
from vendamart.llm.exact_dedup import drop_exact_duplicates
from vendamart.llm.mixing import assign_cyclic_weights, mix_sources
from vendamart.llm.near_dedup import drop_near_duplicates
from vendamart.llm.quality import drop_low_quality, fit_ngram_ratios
from vendamart.llm.queries import (
    read_documents,
    token_report,
    get_tokenizer_path,
    read_trusted_ids,
)
from vendamart.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled high quality."""
    return drop_low_quality(
        docs, fit_ngram_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest ID, even among identical rows."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2 and 3. Each document appears zero to three times."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, token count, and digests of the IDs and the decoded text."""
    return token_report(encode_runs(docs, get_tokenizer_path(), round_trip=True))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
