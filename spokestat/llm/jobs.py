"""Corpus jobs: one ``(spark, data_dir) -> DataFrame`` function per operator.

``data_dir`` holds the tables ``documents``, ``labels``, ``embeddings`` and
``pages`` as Parquet. Vocabulary files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.llm.alignment import align_tokenizers
from spokestat.llm.fingerprints import fingerprint_edits
from spokestat.llm.line_cleaning import clean_lines
from spokestat.llm.mixing import mix_sources
from spokestat.llm.near_duplicates import group_near_duplicates
from spokestat.llm.page_text import extract_main_text
from spokestat.llm.quality import score_quality
from spokestat.llm.repeated_passages import remove_repeats
from spokestat.llm.runs import find_runs
from spokestat.llm.subwords import encode_pieces
from spokestat.llm.token_counts import count_tokens
from spokestat.llm.token_files import read_token_files, write_token_files
from spokestat.llm.vector_search import top_inner_products, whole_vectors
from spokestat.session import work_root

#: A word of a text: what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which have over 2,048 tokens."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"), limit=2048)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and check-sum each document's ids."""
    path = f"{work_root(spark)}/spokestat/token-files/{uuid.uuid4().hex}"
    write_token_files(table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to targets of 150% of the corpus in words."""
    docs = table(spark, data_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return mix_sources(docs.select("doc_id", "source", words.alias("words")), size="words")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return extract_main_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every fiftieth embedding."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, F.col("id") % 50 == 0, k=5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version, and how alike they are."""
    return fingerprint_edits(table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no quality model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, as learnt from the labels outside the held-out fifth."""
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return group_near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_pieces(table(spark, data_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occurred before."""
    left = remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every document, and whether it is fit to keep once lines that are no text are gone."""
    return clean_lines(table(spark, data_dir, "documents")).drop("clean_text")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every document its number of periodic runs, the one with the most periods, and check sums of all runs and of the text without repeats."""
    runs = F.col("runs")
    lines = F.transform(runs, lambda run: F.concat(run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"), F.lit("\n")))
    # Compared by products, so that equal numbers of periods stay equal; the earlier run stays then.
    most = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    found = find_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokenizers(table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
