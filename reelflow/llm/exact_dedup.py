"""Exact deduplication of an ever-growing corpus with streaming state that never expires.

Two texts are equal when they are identical after removing all white space of
``[\\x20\\x09-\\x0D]``.  A streaming aggregation keeps one small record per
distinct text: its SHA-256, how many rows have it, and the row that stays (its
id, length and the file it was read from).  The state lives in RocksDB, on
disk and in the checkpoint folder, so it outgrows memory and survives lost
executors.  When a digest is met more than once, the full texts behind it are
compared, and the job fails rather than drop a text whose digest merely
collides.

Of equal texts, the row with the most characters before that removal stays,
then that with the smallest id.  Null and empty texts are equal to each other;
a repeated id counts each time; an empty table gives an empty result; other
columns pass through ``drop_exact_duplicates`` unchanged.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.storage import without_ids
from reelflow.session import scratch_path

_ARRIVALS = "digest string, doc_id long, n_chars long, file string"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    # Stores of a finished stream are closed by the next maintenance.
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
    # Each partition has a store of its own; megabytes reserved for each one's logs would add up.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SeenTexts:
    """The texts met so far, under one folder of shared storage; later runs may add to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._arrivals, self._checkpoint = f"{folder}/arrivals", f"{folder}/state"

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take in more documents: land their digests, then stream the new ones into the state."""
        text = docs[text_col]
        docs.select(F.sha2(without_white_space(text), 256).alias("digest"), docs[id_col].cast("long").alias("doc_id"),
                    F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"),
                    F.input_file_name().alias("file")).write.mode("append").parquet(self._arrivals)
        with _settings(self._spark, _STATE_SETTINGS):
            stream = self._spark.readStream.schema(_ARRIVALS).parquet(self._arrivals)
            groups = stream.groupBy("digest").agg(
                F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "file")).alias("kept"),
                F.count(F.lit(1)).alias("group_size"))
            (groups.writeStream.outputMode("update").format("noop").trigger(availableNow=True)
             .option("checkpointLocation", self._checkpoint).start().awaitTermination())

    def arrivals(self) -> DataFrame:
        """Digest, id, length and file of every row taken in."""
        return self._spark.read.schema(_ARRIVALS).parquet(self._arrivals)

    def groups(self) -> DataFrame:
        """A row per distinct text: digest, number of rows, and id, length and file of the row that stays."""
        with _settings(self._spark, _STATE_SETTINGS):
            state = self._spark.read.format("statestore").load(self._checkpoint)
        kept, size = (F.col("value").getField(name) for name in state.schema["value"].dataType.names)
        return state.select(F.col("key.digest").alias("digest"), size.alias("group_size"),
                            (-kept["order"]).alias("keep_id"), kept["n_chars"].alias("keep_chars"),
                            kept["file"].alias("keep_file"))


def check_full_texts(docs: DataFrame, groups: DataFrame, text_col: str = "text") -> None:
    """Compare the full texts behind every digest met more than once; raise if any differ."""
    texts = docs.select(without_white_space(docs[text_col]).alias("content")) \
        .withColumn("digest", F.sha2("content", 256))
    hits = texts.join(groups.filter("group_size > 1").select("digest"), "digest", "left_semi")
    # Least and greatest are found within each task first, so a text with very many copies stays cheap.
    spans = hits.groupBy(F.unhex("digest").alias("key")).agg(F.min("content").alias("least"),
                                                             F.max("content").alias("greatest"))
    if not spans.filter("least <> greatest").isEmpty():
        raise ValueError("different texts share a SHA-256 digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text, the group's size and whether it is that row."""
    seen = SeenTexts(docs.sparkSession, scratch_path(docs.sparkSession, "seen-texts"))
    seen.add(docs, id_col, text_col)
    groups = seen.groups()
    check_full_texts(docs, groups, text_col)
    return seen.arrivals().join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; ids must be unique."""
    dropped = exact_duplicates(docs, id_col, text_col).filter("NOT kept").select(F.col("doc_id").alias(id_col))
    return without_ids(docs, dropped, id_col)
