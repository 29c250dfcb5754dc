"""Turn the ``documents`` table into token ids for training.

Each stage is a function of ``(spark, docs, folder)``. Its result is written as a table and read
back, so that a lost executor never costs more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from ledgerlens.llm.texts import read_documents
from ledgerlens.sources.tables import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontamination.without_benchmark_items(docs, read_documents(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, live-looking credentials masked."""
    return secret_scan.mask_live_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", bpe.encode_text(spark, bpe.load_encoder()).alias("ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret scan", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of Parquet tables."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
