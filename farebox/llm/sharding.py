"""Contiguous, balanced shards from global byte-size prefix sums.

Documents are put in id order by a range partitioning.  Every partition adds
up its own sizes, the totals of the partitions give each one its start in the
whole corpus, and the corpus is cut at equal targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored


def text_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One light row per document: ``doc_id``, ``size`` (UTF-8 bytes plus 1) and ``text_crc32``."""
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, size, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        sizes = batch.column(1).to_numpy(zero_copy_only=False)
        before = size + np.cumsum(sizes) - sizes
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, part)), pa.array(before), pa.array(np.arange(rows, rows + n))],
            ["doc_id", "size", "text_crc32", "part", "size_before", "rows_before"])
        size, rows = size + int(sizes.sum()), rows + n


def balanced_shards(sizes: DataFrame, shards: int) -> DataFrame:
    """Give each row of ``sizes`` (doc_id, size, text_crc32) a ``shard`` and its ``slot`` there.

    Shards are runs of consecutive ids whose total sizes differ by about one
    document; ``slot`` counts from 0 without gaps in id order.  Rows with the
    same id stand in order of size and checksum, NULL ids first.  More shards
    than documents leave some shards empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    order = ["doc_id", "size", "text_crc32"]
    kind = sizes.schema["doc_id"].dataType.simpleString()
    placed = stored(sizes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _running_sums,
        f"doc_id {kind}, size long, text_crc32 long, part long, size_before long, rows_before long"), "running-sizes")
    # One total for each partition, whatever the number of documents.
    totals = placed.groupBy("part").agg(F.sum("size"), F.count("*")).orderBy("part").collect()
    starts, size, rows = [], 0, 0
    for part, part_size, part_rows in totals:
        starts.append((part, size, rows))
        size, rows = size + part_size, rows + part_rows
    offsets = sizes.sparkSession.createDataFrame(starts, "part long, size_start long, rows_start long")
    middle = F.col("size_start") + F.col("size_before") + F.expr("size div 2")
    # The document's middle decides, so a shard ends next to its target.
    shard = F.least(F.lit(shards - 1), F.floor(middle / F.lit(max(size, 1) / shards))).cast("int")
    cut = (placed.join(F.broadcast(offsets), "part")
           .select(*order, shard.alias("shard"), (F.col("rows_start") + F.col("rows_before")).alias("row")))
    first = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (cut.join(F.broadcast(first), "shard")  # one row for each shard
            .select(*order, "shard", (F.col("row") - F.col("first_row")).alias("slot")))
