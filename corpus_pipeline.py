"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder with the other tables, and returns a DataFrame. ``run`` writes every
stage's result to the session's checkpoint folder and hands it to the next.

Empty tables pass through all stages. A NULL or empty text is scored like any
other, has no near duplicates, leaks and personal data, and takes one token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, near_duplicates, packing, personal, quality
from starmart.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is more likely bad than good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs, labels, F.lit(True))
    return docs.where(quality.quality_score(model)("text") >= 0.5)


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """Of rows with one id, keep the one whose text sorts first; rows without an id all stay.

    Texts are only shuffled where ids do repeat, and then those rows' alone.
    """
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count()
                      .where("count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return docs
    order = F.struct(F.col("text").isNull(), "text", F.xxhash64(*docs.columns))
    first = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(F.struct(*docs.columns), order).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with near-equal texts, and of rows with one id, keep a single one.

    That is the document with the smallest id.
    """
    docs = one_row_per_document(docs)
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id",
                     "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontaminate.find_benchmark_items(docs, items).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    find = personal.personal_data(personal.learn_tagger(docs))
    text = F.when(F.col("text").isNotNull(), find("text")["redacted"])
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's documents; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
