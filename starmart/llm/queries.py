"""Ready-made corpus jobs over the tables of one folder.

Each takes the session and the folder and reads ``{folder}/{table}.parquet`` whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_bpe, chat, decontaminate, filter_audit, near_duplicates, nearest
from starmart.llm import packing, periodic_runs, personal, quality, warc
from starmart.llm import token_counts as tokens
from starmart.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 90 % of their three-word shingles, directly or in chains."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), shingle=3,
                                                 percent=90)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as they fall in the whole document."""
    return tokens.count_tokens(_table(spark, folder, "documents"))


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The longest snapshot of every logged conversation, as training text."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles."""
    return decontaminate.find_benchmark_items(_table(spark, folder, "documents"),
                                              _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's capture, read back from the archives that were written from the pages."""
    path = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, "2024-01-01T00:00:00Z")
    seen = F.col("record_type") == "revisit"
    records = warc.read_records(spark, path).withColumns({
        "payload_bytes": F.when(seen, F.expr("try_cast(regexp_extract(http_headers, "
                                             "'(?i)content-length: *([0-9]+)', 1) as long)"))
        .otherwise(F.octet_length("payload").cast("long")),
        "sha256": F.when(seen, F.regexp_replace("payload_digest", "^sha256:", ""))
        .otherwise(F.sha2("payload", 256)),
        "note": F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")),
    }).drop("payload", "http_headers")
    number = lambda text: F.regexp_extract(text, r"capture: *(-?\d+)", 1).cast("long")
    return warc.assemble(records).select(
        number("metadata.note").alias("page_id"), F.col("response.payload_bytes"),
        F.col("response.sha256").alias("payload_digest"), F.col("response.record_type"),
        F.regexp_extract("response.refers_to", r"(-?\d+)$", 1).try_cast("long").alias("refers_to"))


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds, of which kinds and where."""
    docs = _table(spark, folder, "documents")
    find = personal.personal_data(personal.learn_tagger(docs))
    found = docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in personal.KINDS),
                        F.sha2(_span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _span_text(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train(docs, _table(spark, folder, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality.quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ids = F.col("coded.ids")
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", byte_bpe.round_trip()("text").alias("coded")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids, " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def repeating_documents(docs: DataFrame) -> DataFrame:
    """How many periodic runs every document has, and which repeats its period most often.

    ``exponent_milli`` is the run's length in thousandths of its period. Of equal ones the
    first run by start and period counts. Digests cover all runs and the collapsed text.
    """
    def more_often(best: Column, run: Column) -> Column:
        # Compared as fractions of whole numbers; runs come by start and period.
        better = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | better, run).otherwise(best)

    runs = F.col("found.runs")
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform(runs, line), "\n"),
                     F.when(F.size(runs) > 0, "\n").otherwise(""))
    found = docs.select("doc_id", periodic_runs.periodic_runs()("text").alias("found"))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        F.aggregate(runs, none, more_often).alias("best"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in each order they can be applied in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"),
                                      _table(spark, folder, "labels"))
