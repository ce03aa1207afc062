"""The corpus jobs over the tables of one folder, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm import exact, html, licences, near, packing, quality, repeats, tokens, toxicity, vectors, warc
from topicpulse.session import new_run_dir
from topicpulse.sources.tables import read_table


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number and digest of its token ids, and the digest of the text decoded from them."""
    tokenizer = tokens.read_tokenizer()
    ids = tokens.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer)
    return tokens.decode_ids(ids, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokens.read_tokenizer())


def remainder(column: str, parts: int) -> Column:
    """A fixed share of ids to hold out: the CRC-32 of the id's text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the toxicity score of its whole text, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(remainder("doc_id", 4) != 2))
    return toxicity.score_texts(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the quality score of its whole text, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.fit(docs, labels.where(remainder("doc_id", 5) != 0))
    return quality.score_texts(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document that stays of those with the same text, white space aside."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into WARC archives, split them into members, and read all records back by their index."""
    folder = new_run_dir(spark, "page_archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/streams")
    index = warc.split_members(spark, f"{folder}/streams", f"{folder}/members")
    return warc.read_records(index, payloads=False).drop("url")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the group of texts with four fifths of their four-word runs in common that it belongs to."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its near duplicates of the same label, and their group."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many bytes passages cover that also stand earlier in the corpus, and the digest of the rest."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document is or names."""
    return licences.find_licences(read_table(spark, tables_dir, "documents"), licences.known_digests(spark))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return html.main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
