"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of landed tables.  All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.exact_dedup import drop_exact_duplicates
from reelflow.llm.packing import pack_documents
from reelflow.llm.phrase_index import drop_contaminated
from reelflow.llm.quality import select_documents
from reelflow.llm.simhash import drop_near_duplicates
from reelflow.session import checkpointed


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that the quality model finds toxic or of low quality."""
    return select_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that are equal but for white space, keep one."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents linked by near-equal fingerprints, keep one."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode and pack what is left into training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, storing what each one returns."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, root), "corpus")
    return docs
