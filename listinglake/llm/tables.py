"""Readers for the text tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listinglake.llm.corpus import BLOCK_BYTES
from listinglake.runtime import repartition_if_small
from listinglake.sources.storage import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single small file is repartitioned across all cores; the shuffle costs less than any
    downstream operator.
    """
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    metadata = (
        docs.select("_metadata.file_size").first()
        if len(docs.inputFiles()) == 1
        else None
    )
    return (
        repartition_if_small(docs, "doc_id")
        if metadata and metadata.file_size < n_cores * BLOCK_BYTES
        else docs
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled good quality and not labelled toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
