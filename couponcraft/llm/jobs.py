"""One function per whole-table job: (spark, data_dir) -> DataFrame.

``data_dir`` holds the tables as Parquet: ``documents`` (doc_id, text, lang,
source), ``conversations`` (conv_id, turn, role, text) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from couponcraft.llm import (
    hard_negatives,
    language,
    line_quality,
    line_runs,
    mixing,
    nearest,
    packing,
    periodic_runs,
    reply_trees,
    secret_scan,
    simhash,
    substrings,
    token_counts,
)
from couponcraft.llm.text import word_count


# A document with more tokens does not fit into one context window.
CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return tokenizer_file("byte_bpe_50k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    judged = line_quality.judge_lines(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("clean_text")


def removed_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines that repeat an earlier passage of the corpus, and the text without them."""
    cleaned = line_runs.remove_repeated_runs(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "runs.*")


def _digest(turns: Column) -> Column:
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation written with the chat template and read back, as counts and digests.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each
    turn replies to the one before it; turns that share a number follow each
    other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), "role", "text", F.row_number().over(order).alias("message_id")
    ).withColumns({"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)})
    chats = reply_trees.conversations_from_trees(messages)
    read = chats.select(
        F.col("tree_id").alias("conv_id"),
        reply_trees.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(F.col("turns")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _listed(findings: Column) -> Column:
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document: counts per kind, and all spans by position."""
    versions = documents(spark, data_dir).select(F.col("doc_id").alias("path"), "text")
    found, _ = secret_scan.scan_versions(versions)

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("path").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(documents(spark, data_dir), max_bits=2, shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in 50-word passages of earlier documents, and a digest of the rest."""
    cleaned = substrings.remove_repeated_passages(documents(spark, data_dir), window=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mixture with weighted sources."""
    sizes = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into the pieces that fill training sequences of 2048 tokens."""
    return packing.pack(documents(spark, data_dir), default_tokenizer())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    table = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = language.learn_prototypes(table.where(~held_out))
    found = table.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10)


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    text = F.coalesce("text", F.lit(""))
    n_tokens = token_counts.token_count(text, tokenizer_file("piece_bpe_32k.model"))
    counted = documents(spark, data_dir).select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def periodic_stretches(documents: DataFrame) -> DataFrame:
    """Per document, how many stretches repeat with a short period, the strongest of them, and digests of all and of the rest.

    The strongest run spans the most periods; ties go to the first one, then to the shorter period.
    """
    found = documents.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def stronger(a: Column, b: Column) -> Column:
        # Lengths over periods are compared as whole numbers. The runs come in order, so a tie keeps the first.
        return F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), stronger)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("*", best.alias("best"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, for vectors of whole numbers, whose scores are whole too."""
    mined = hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
    return mined.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
