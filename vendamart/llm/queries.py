"""Report queries over a directory of Parquet tables: `documents`, `labels` and `conversations`.

Long outputs, such as texts and token ids, are reported as SHA-256 digests so runs can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendamart.llm.bpe import explode_runs, encode_runs
from vendamart.llm.chat import audit_chats, format_chats, records_from_turns
from vendamart.llm.corpus import sha256
from vendamart.llm.exact_dedup import find_exact_duplicates
from vendamart.llm.mixing import assign_cyclic_weights, plan_mix
from vendamart.llm.near_dedup import SimilarityConfig, find_near_duplicates
from vendamart.llm.personal_data import find_personal_data
from vendamart.llm.prefix_trie import NODE, PrefixTrie, build_prefix_trie
from vendamart.llm.quality import assess_quality, fit_ngram_ratios
from vendamart.llm.secret_scan import STRONG_KINDS, scan_secrets
from vendamart.llm.structure_repair import repair_conversations, repair_summary
from vendamart.llm.substring_dedup import remove_repeated_passages
from vendamart.llm.suffix_array_dedup import remove_repeated_bytes
from vendamart.llm.toxicity import fit_toxicity, score_toxicity
from vendamart.llm.turns import ordered_concat_sha256
from vendamart.sources.parquet_exports import read_extra_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    docs = read_documents(spark, data_dir)
    return find_exact_duplicates(docs).withColumnRenamed("digest", "text_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality assessment against the trusted documents."""
    docs = read_documents(spark, data_dir)
    return assess_quality(
        docs, fit_ngram_ratios(docs, read_trusted_ids(spark, data_dir))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% three-word shingle similarity."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix with cyclic source weights 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the ids are `held_out` from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, read_extra_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages found in earlier documents."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte strings repeated anywhere in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha256(F.col("kept")).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with a count for each of the `STRONG_KINDS`."""
    return span_report(scan_secrets(read_documents(spark, data_dir)), STRONG_KINDS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with counts of the four most common kinds."""
    findings = find_personal_data(read_documents(spark, data_dir))
    return span_report(findings, ("email", "ip", "card", "phone"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    runs = encode_runs(
        read_documents(spark, data_dir), get_tokenizer_path(), round_trip=True
    )
    return token_report(runs).drop("ids")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, then read it back to report counts and digests."""
    return chat_report(records_from_turns(read_conversations(spark, data_dir)))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the conversations that share it."""
    return trie_report(build_prefix_trie(read_conversations(spark, data_dir)))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits to make its turns alternate."""
    conversations = read_conversations(spark, data_dir)
    return repair_report(repair_conversations(conversations), conversations)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extra_table(spark, data_dir, "conversations")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extra_table(spark, data_dir, "documents")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_extra_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the word-level vocabulary path in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def token_report(runs: DataFrame) -> DataFrame:
    """Return each document's token `ids`, token count and digests, computed once per run."""
    run_summaries = runs.select(
        "doc_ids",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        sha256(F.col("decoded")).alias("decoded_sha256"),
        "ids",
    )
    return explode_runs(run_summaries)


def span_report(findings: DataFrame, counted_kinds: Sequence[str]) -> DataFrame:
    """Return a count per kind in `counted_kinds`, a digest of those spans and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        sha256(serialize_spans(filter_spans(*counted_kinds))).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def chat_report(records: DataFrame) -> DataFrame:
    return audit_chats(format_chats(records))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node with a digest of the ids that end there, counting one token per byte."""
    # Concatenate id ranges in parallel first, so a hot node has few pieces to hash.
    member_ids = F.concat_ws(
        ",", F.sort_array(F.collect_list("member")).cast("array<string>")
    )
    id_bucket = F.shiftright("member", 12).alias("nearby")
    pieces = trie.ends.groupBy(*NODE, id_bucket).agg(member_ids.alias("piece"))
    end_digests = ordered_concat_sha256(pieces, NODE, "nearby", ",")
    nodes = trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens")
    digest = F.coalesce("digest", sha256(F.lit(""))).alias("ends_sha256")
    return nodes.join(end_digests, list(NODE), "left").select(*nodes.columns, digest)


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return a summary and a digest of the repaired turns for each `conv_id` in `conversations`."""
    repaired_turns = edits.filter("edit <> 'D'").withColumn(
        "piece", F.concat_ws(":", "role", "text")
    )
    summary = repair_summary(edits)
    digest = F.coalesce("digest", sha256(F.lit(""))).alias("repaired_sha256")
    return (
        conversations.select("conv_id")
        .dropna()
        .distinct()
        .join(summary, "conv_id", "left")
        .join(
            ordered_concat_sha256(repaired_turns, ["conv_id"], "step", "\n"),
            "conv_id",
            "left",
        )
        .select(*summary.columns, digest)
        .fillna(0)
        .fillna("")
    )
