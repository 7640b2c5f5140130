"""From raw documents to packed training sequences.

Each stage takes all that the one before kept and returns the columns of
`documents`; the last returns the packed pieces.  Stages are written as Parquet in
between, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import likely, read_table, stored
from tablecraft.llm.jaccard import similar_documents, with_similarity
from tablecraft.llm.line_chunks import remove_repeated_chunks
from tablecraft.llm.packing import pack_documents
from tablecraft.llm.quality import fit_on_documents, score_documents
from tablecraft.llm.repeats import remove_repeats

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LONG_PASSAGE = 50


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = fit_on_documents(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(docs, model).where("score >= 0.5").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut blocks of lines that stand earlier in the corpus; a document that has nothing else goes.

    So does a near copy of the document that its lines were copied from: the changed lines
    left of it would resemble no other document.
    """
    cut = stored(_shortened(remove_repeated_chunks(docs), "n_removed_lines", "copied_from"))
    torn = stored(cut.where("copied_from != doc_id").select("doc_id", "copied_from").distinct())
    originals = docs.select(F.col("doc_id").alias("copied_from"), F.col("text").alias("other"))
    pairs = likely(docs.select("doc_id", "text"), torn, "doc_id").join(torn, "doc_id").join(likely(originals, torn, "copied_from"), "copied_from")
    near = with_similarity(pairs).groupBy("doc_id").agg(F.every("similar").alias("near")).where("near")
    return cut.join(near, "doc_id", "left_anti").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of rows with the same id and text."""
    groups = similar_documents(docs)
    kept = docs.join(groups.where("component_id = doc_id").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.withColumn("digest", F.sha2("text", 256)).dropDuplicates(["doc_id", "digest"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; a document that has nothing else goes."""
    return _shortened(remove_repeats(docs, LONG_PASSAGE), "n_removed")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 1,024."""
    return pack_documents(docs)


def _shortened(docs: DataFrame, removed: str, *more: str) -> DataFrame:
    left = docs.where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS, *more)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
