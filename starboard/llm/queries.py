"""The corpus operators with production parameters, over the tables of one folder.

Each function takes the session and the folder that holds ``<table>.parquet``
and returns the operator's full result; texts are returned as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm import byte_bpe
from starboard.llm.decontamination import find_questions
from starboard.llm.filter_audit import audit_filters
from starboard.llm.licenses import find_licenses
from starboard.llm.line_dedup import drop_repeated_lines
from starboard.llm.line_quality import METRICS, fit_line_model, score_documents
from starboard.llm.near_dedup import find_near_duplicates
from starboard.llm.page_text import extract_text
from starboard.llm.personal_data import KINDS, OTHER, find_personal_data
from starboard.llm.repeats import remove_repeats
from starboard.llm.resampling import resample
from starboard.llm.shards import assign_shards
from starboard.llm.tables import read_table
from starboard.llm.url_filter import judge_urls

#: Sites and languages to keep or to leave out.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in three or more documents, dropped from all but one of them."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids, and those ids decoded again."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with at most 64 MiB of text in a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once in the corpus."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line statistics and whether enough of it is content."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_line_model(docs, read_table(spark, data_dir, "labels"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return score_documents(docs, model).select("doc_id", *first, *[c for c in METRICS if c not in first])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with other numbers and names."""
    found = find_questions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_words", "share", "exact")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates; the smallest id of a group is kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("digest")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts per kind and the positions of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda e: F.concat_ws(
        ":", e["kind"], e["start"].cast("string"), e["end"].cast("string"))), ",")
    of = lambda kind: F.filter("entities", lambda e: e["kind"] == kind)
    base = F.filter("entities", lambda e: e["kind"] != OTHER)
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("entities")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in a document, with its position and how much of it is there."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page is allowed, by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).drop("url")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, per source."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
