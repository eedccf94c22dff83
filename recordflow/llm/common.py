"""Steps that several corpus operators share: table reading, lineage cuts and grouped Arrow streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import shared_folder
from recordflow.sources.tables import table_path


# Upper case becomes lower case, and ASCII characters other than letters and digits separate words.
WORD_BYTES = bytes(
    i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256)
)


def normalised_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the written copy, so a lost executor costs only the tasks
    it ran.  Spark removes the files once nothing refers to them.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int, limit: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` columns, from batches sorted by those columns.

    A run longer than ``limit`` rows comes in several pieces, so no group is ever
    held whole; callers see equal keys in consecutive pieces.
    """
    held: list[pa.RecordBatch] = []
    rows, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_pylist() for i in range(keys)]
        marks = list(zip(*columns, strict=True))
        start = 0
        for i, mark in enumerate(marks):
            if mark != last or rows + i - start >= limit:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, rows, start, last = [], 0, i, mark
        held.append(batch.slice(start))
        rows += batch.num_rows - start
    if held:
        yield pa.Table.from_batches(held)


def with_block_pairs(rows: DataFrame, node: str, blocks: str) -> DataFrame:
    """Deal the rows of a group into ``blocks`` blocks and repeat each for every pair of blocks that it is part of.

    Adds ``i, j`` (the pair, ``i <= j``) and ``block``.  All rows of a pair together cover
    every pair of rows from the two blocks, so a large group is compared in many small tasks.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64(node), F.col(blocks)))
    rows = rows.withColumn("other_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    return rows.withColumns({"i": F.least("block", "other_block"), "j": F.greatest("block", "other_block")}).drop("other_block")


def keep_texts(docs: DataFrame, make_test: Callable[[], Callable[[list[str | None]], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes a test, with all their columns, filtered where they lie.

    ``make_test`` runs once in each task and returns a function from texts to decisions.
    """
    where = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in batches:
            yield batch.filter(pa.array(test(batch.column(where).to_pylist()), pa.bool_()))

    return docs.mapInArrow(scan, docs.schema)
