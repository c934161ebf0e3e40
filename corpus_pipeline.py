"""Corpus pipeline: quality filtering, document and passage dedup, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All but the last preserve
the columns of ``docs``. Null and empty texts are dropped by the first stage, but pass through the
others when those run standalone. Empty input produces empty output. See the individual operators
for how ties, duplicate rows and null ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm.bpe import encode_documents
from listinglake.llm.corpus import workspace
from listinglake.llm.decontamination import remove_contaminated
from listinglake.llm.jaccard_join import drop_near_duplicates
from listinglake.llm.quality import fit_quality_rules, filter_by_quality
from listinglake.llm.queries import WORD_TOKENIZER
from listinglake.llm.substring_dedup import remove_repeats
from listinglake.llm.tables import read_documents, read_table, read_trusted_ids
from listinglake.llm.tokenizing import resolve_tokenizer_path
from listinglake.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted set."""
    return filter_by_quality(
        docs, fit_quality_rules(docs, read_trusted_ids(spark, sf_dir))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` if present."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ``ids``, decoded text and ``n_tokens``."""
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decoded=True
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
