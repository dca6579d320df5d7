"""From raw documents to packed training sequences.

The stages run one after the other, each on what the one before it kept:
line-first cleaning, removal of repeated line runs, near-duplicate removal,
mixing of the sources, and packing. ``documents`` has the columns doc_id, text,
lang, source and n_chars; all stages but the last return them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcraft.llm import line_quality, line_runs, mixing, packing, simhash
from couponcraft.llm.jobs import default_tokenizer, documents
from couponcraft.llm.text import LAST_ID, word_count
from couponcraft.runtime import scratch_path


def row_key(docs: DataFrame) -> Column:
    """A hash of all columns, so rows that share an id, or have none, stay apart unless they are equal."""
    return F.xxhash64(*[F.col(c) for c in docs.columns], *[F.col(c).isNull() for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that fail as a whole."""
    kept = line_quality.judge_lines(docs).where("quality.kept")
    text = F.col("quality.clean_text")
    return kept.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs that an earlier document has; a full copy keeps its row with an empty text."""
    text = F.col("runs.text")
    cleaned = line_runs.remove_repeated_runs(docs)
    return cleaned.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or any if none has one."""
    keyed = docs.withColumns({"key": row_key(docs), "id": F.coalesce("doc_id", F.lit(LAST_ID))})
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), max_bits=2, shingle_words=3)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(keyed.select("key", "id"), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.*")
    return keyed.join(first, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source supplies its share of words."""
    keyed = docs.withColumn("key", row_key(docs))
    mixed = mixing.mix(keyed.select(F.col("key").alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    copies = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    taken = keyed.join(copies, "key").dropDuplicates(["key"])
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 2048 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_repeated_runs),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written and read again."""
    folder = scratch_path(spark, "corpus-pipeline")

    def applied(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        path = f"{folder}/{name.replace(' ', '-')}"
        function(spark, docs, data_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(applied, STAGES, documents(spark, data_dir))
