"""From raw documents to token ids: the stages of a training-corpus pipeline.

``run`` applies ``STAGES`` in order to the table ``documents`` of a data folder.
A stage takes ``(spark, docs, data_dir)`` and returns documents in the same
layout; the last one returns their token ids. Each result is written as a table
before the next stage reads it, so a lost executor never repeats a whole run.
Rows count one by one: ids may be null or repeat, and none is dropped for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.llm.jobs import WORD, table, vocabulary_file
from spokestat.llm.mixing import mix_sources
from spokestat.llm.near_duplicates import group_near_duplicates
from spokestat.llm.quality import score_quality
from spokestat.llm.repeated_passages import remove_repeats
from spokestat.llm.subwords import encode_pieces
from spokestat.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents as a new table with a number ``row`` for each, which stays the same however often they are read."""
    return materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "rows")


def _single_ids(docs: DataFrame) -> DataFrame:
    """The documents with a ``key``: the id if no other row has it, else a number made of id and text, mostly above all ids."""
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where((F.col("n") > 1) & F.col("doc_id").isNotNull())
    repeated = materialize(repeated.select(F.col("doc_id").alias("again")), "repeated-ids")  # mostly empty, so the join moves no texts
    joined = docs.select(COLUMNS).join(repeated, F.col("doc_id") == F.col("again"), "left")
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return joined.withColumn("key", F.when(F.col("doc_id").isNull() | F.col("again").isNotNull(), made).otherwise(F.col("doc_id"))).drop("again")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the table ``labels``, doesn't reject."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, labels, keep=COLUMNS[1:])
    return scored.where(F.col("predicted") != 0).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the least id, of each group that shares 80% of its five-word shingles."""
    docs = _single_ids(docs)
    repeats = group_near_duplicates(docs, shingle_words=5, percent=80, id_col="key").where(~F.col("kept"))
    return docs.join(repeats.select("key"), "key", "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that an earlier text, or the same one, has already."""
    left = remove_repeats(docs, keep=["lang", "source"], whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents left out or repeated until each source has its share of words; a repeated one is so many rows."""
    docs = _numbered(docs)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    copies = mix_sources(docs.select("doc_id", "source", "row", words.alias("words")), size="words", row_col="row").where(F.col("copies") > 0)
    joined = docs.join(copies.select("row", "copies"), "row")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_pieces(docs, vocabulary_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_targets),
    ("subword ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the finished corpus."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
