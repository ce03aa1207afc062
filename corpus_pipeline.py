"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function (spark, docs, tables_dir) -> DataFrame whose result is written and is the
next one's ``docs``. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.llm import exact, near, packing, quality, repeats, tokens
from topicpulse.session import new_run_dir, short_lived_shuffles
from topicpulse.sources.tables import read_table

GOOD = 0.3  # least quality score of a document that stays
SHINGLE = 5  # words in the runs that near duplicates share


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among those of ``gone``. A document without a doc_id stays."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose quality score is below ``GOOD``; the classifier learns from the labels table."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return without(docs, quality.score_texts(docs, model).where(F.col("score") < GOOD))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each text, white space aside, and one row of those that repeat its doc_id too."""
    def row(digest: Column) -> Column:
        return F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), digest)

    with short_lived_shuffles(spark):
        first = exact.exact_duplicates(docs).where("kept").select(row(F.col("text_sha256")).alias("own_row")).distinct()
    rows = docs.withColumn("own_row", row(F.sha2(exact.normalized("text"), 256))).join(first, "own_row", "left_semi")
    return rows.withColumn("own_copy", F.row_number().over(Window.partitionBy("own_row").orderBy("own_row"))) \
        .where("own_copy = 1").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of texts with four fifths of their five-word runs in common."""
    with short_lived_shuffles(spark):
        groups = near.near_duplicates(docs, shingle=SHINGLE)
    return without(docs, groups.where("not kept"))


def without_broken_characters(text: Column) -> Column:
    """A text without the bytes that form no character.

    Spark turns such bytes into U+FFFD, which texts may also hold themselves; theirs are spelled as
    a null character and a digit meanwhile, and null characters too.
    """
    spelled = F.replace(F.replace(text, F.lit("\0"), F.lit("\0" "0")), F.lit("\uFFFD"), F.lit("\0" "1"))
    valid = F.replace(F.make_valid_utf8(spelled), F.lit("\uFFFD"), F.lit(""))
    return F.replace(F.replace(valid, F.lit("\0" "1"), F.lit("\uFFFD")), F.lit("\0" "0"), F.lit("\0"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts, and count the characters anew.

    A document of which nothing is left goes; null and empty texts stay as they are. If a cut leaves part
    of a character's bytes, these go too; replacement characters of the text itself stay.
    """
    cut = repeats.remove_repeats(docs, whole_rows=True).where("n_removed < n_bytes or n_bytes = 0")
    text = F.when(F.col("n_removed") > 0, without_broken_characters(F.col("kept").cast("string"))) \
        .otherwise(F.col("document.text"))
    size = F.when(F.col("n_removed") > 0, F.length("new_text")).otherwise(F.col("document.n_chars"))
    new = {"text": F.col("new_text"), "n_chars": size}
    return cut.withColumn("new_text", text).select(
        *(new.get(name, F.col(f"document.`{name}`")).cast(kind).alias(name) for name, kind in docs.dtypes))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    return packing.pack_documents(docs, tokens.read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
