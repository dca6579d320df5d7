"""Records of large CSV files, read by many tasks although quoted texts may hold line breaks.

A line break ends a record unless it stands inside quotes. Whether it does
depends on all quotes before it, so each block of a file first counts its lines with an
odd number of quotes: only these open or close a text that runs on. A running
sum over the few blocks of a file then tells every task where it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponcraft.runtime import bounded_broadcast

BLOCK = ["file", "block"]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block, and name the record of each line that is only a part of one.

    With ``k`` open or closing lines before it, a line stands inside a text if
    ``k`` is odd. The part of ``k // 2`` such pairs is the number of its record.
    """
    last, line, turns = None, 0, 0
    for batch in batches:
        odd = pc.bit_wise_and(pc.count_substring(batch["value"], '"'), 1).to_numpy(zero_copy_only=False).astype(np.int64)
        blocks = list(zip(batch["file"].to_pylist(), batch["block"].to_pylist(), strict=True))
        starts = [i for i, b in enumerate(blocks) if i == 0 or b != blocks[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(blocks)], strict=True):
            if blocks[start] != last:
                last, line, turns = blocks[start], 0, batch["turns"][start].as_py()
            part = batch.slice(start, end - start)
            before = turns + np.cumsum(odd[start:end]) - odd[start:end]
            whole = (before + odd[start:end]) % 2 + before % 2 == 0
            yield pa.record_batch(
                {
                    "file": part["file"],
                    "block": part["block"],
                    "line": np.arange(line, line + len(part)),
                    "record": pa.array(before // 2, mask=whole),
                    "value": part["value"],
                }
            )
            line += len(part)
            turns += int(odd[start:end].sum())


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, or of a folder of files, as texts in ``value``.

    The header, the first record of each file, and blank lines are left out.
    Quotes must stand around whole fields and be written twice inside them; a quote that is never closed
    makes one record of the rest of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    blocks = lines.groupBy(*BLOCK).agg(F.count_if(quotes % 2 == 1).alias("odd"))
    # One row per block of a file.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    turns = blocks.select(*BLOCK, F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("turns"))
    placed = lines.join(bounded_broadcast(turns), BLOCK)
    numbered = placed.mapInArrow(_numbered, "file string, block long, line long, record long, value string")

    is_first = (F.col("block") == 0) & (F.col("line") == 0)
    whole = numbered.where(F.col("record").isNull() & ~is_first).select("value")
    parts = numbered.where(F.col("record").isNotNull()).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"), F.max(is_first).alias("header")
    )
    joined = parts.where(~F.col("header")).select(F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("value"))
    # Files written elsewhere may end their lines with a carriage return too.
    records = whole.unionByName(joined).select(F.regexp_replace("value", "\r$", "").alias("value"))
    return records.where(F.trim("value") != "")
