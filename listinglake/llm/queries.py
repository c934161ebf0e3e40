"""Queries that apply each operator to a full stored table. Each takes ``(spark, data_dir)``.

Long outputs, such as texts and token ids, are returned as digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm.bpe import encode_documents
from listinglake.llm.chat import rotate_perspectives
from listinglake.llm.decontamination import find_contamination
from listinglake.llm.jaccard_join import near_duplicate_classes
from listinglake.llm.quality import fit_quality_rules, evaluate_quality
from listinglake.llm.substring_dedup import strip_repeated_spans
from listinglake.llm.suffix_tree_model import score_documents, train_suffix_tree
from listinglake.llm.tables import read_documents, read_table, read_trusted_ids
from listinglake.llm.token_store import read_token_store, write_token_store
from listinglake.llm.tokenizing import resolve_tokenizer_path
from listinglake.llm.url_filter import ALLOW, BLOCK, filter_urls
from listinglake.llm.warc import read_records, write_archive
from listinglake.runtime import new_work_folder, create_small_frame

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# Each rule is (host, path, action).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree model trained with one seventh of them held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_suffix_tree(
        docs.where(~held_out), new_work_folder(spark, "suffix-tree")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_in_context",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all documents, using those labelled good and non-toxic as the trusted target."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_quality_rules(docs, read_trusted_ids(spark, data_dir))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and summarize the remaining text."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x09-\x0D]", " "
    )
    return (
        strip_repeated_spans(read_documents(spark, data_dir))
        .withColumn("kept", F.array_remove(F.split(normalized_text, " "), ""))
        .select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
            "spans",
        )
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up every URL in the index and read its records back."""
    pages = read_table(spark, data_dir, "pages")
    path = new_work_folder(spark, "archive")
    write_archive(pages, path)
    return read_records(pages, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the word-level BPE tokenizer, and decode them again."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from a benchmark item."""
    docs = read_documents(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at Jaccard >= 0.8 on five-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant's loss mask."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the byte-level token ids of all documents to binary shards, and read them back."""
    docs = read_documents(spark, data_dir)
    path = new_work_folder(spark, "tokens")
    write_token_store(docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)
    return read_token_store(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES``, directly or through its aliases."""
    rules = create_small_frame(
        spark, URL_RULES, "host string, path string, action string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules)
