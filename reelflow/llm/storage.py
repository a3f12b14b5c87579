"""Files written by tasks, and text columns on their way into tasks.

Tasks open files through ``pyarrow.fs``, so a folder may be on any shared
store it knows.  A task names its file at random and reports it in the rows it
returns; only rows of successful attempts reach the stored index, so files of
failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.relational import bounded_broadcast

Batches = Iterator[pa.RecordBatch]
# Bytes of text that reach a Python worker at once, besides one text of any length.
BATCH_BYTES = 2 * 1024 * 1024


def arrow_batches_by_size(spark: SparkSession) -> None:
    """Bound the batches sent to Python by bytes, since texts vary from nothing to megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keyed_text(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The key and the text of each row as columns ``id`` and ``text``; a missing text is empty."""
    arrow_batches_by_size(table.sparkSession)
    return table.select(table[id_col].cast("long").alias("id"),
                        F.coalesce(table[text_col], F.lit("")).alias("text"))


# Let go of what modules keep in this Python worker from one task to the next.
_KEPT: list[Callable[[], None]] = []


def kept_between_tasks(let_go: Callable[[], None]) -> None:
    """Say how to let go of something that a Python worker keeps for more tasks of the same work."""
    _KEPT.append(let_go)


def _let_go() -> None:
    for let_go in _KEPT:
        let_go()


def giving_back_memory(work: Callable[[Batches], Batches], keeps: bool = False) -> Callable[[Batches], Batches]:
    """The same work for ``mapInArrow``, after which Arrow returns the memory that it no longer uses.

    Spark keeps Python workers for later tasks and stages, so what each of them holds adds up.  Work that
    ``keeps`` nothing between its tasks first lets go of what other work has kept.
    """
    def run(batches: Batches) -> Batches:
        if not keeps:
            _let_go()
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def parallel_tasks(spark: SparkSession) -> int:
    """Partitions for small rows that stand for much work, which Spark would otherwise merge."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def new_file(folder: str, ending: str):
    """A new file in the folder, made if absent: its name and an output stream."""
    store, path = arrow_fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return name, store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """Random access to a file of the folder."""
    store, path = arrow_fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")


def sha256_of_list(items: Column) -> Column:
    """Lowercase hex SHA-256 of an array's strings joined by commas."""
    return F.sha2(F.array_join(items, ","), 256)


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """The documents whose id isn't among the dropped ones, with all their columns.

    As long as the dropped ids are few enough to be sent to all tasks, the documents stay where they are read.
    """
    return docs.join(bounded_broadcast(dropped), id_col, "left_anti").select(docs.columns)
