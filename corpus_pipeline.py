"""The corpus pipeline: from raw documents to encoded training texts.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables.  ``run`` writes what a stage returns to the
shared work folder and reads it again for the next one, so a lost executor never
repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm import byte_bpe
from starboard.llm.decontamination import drop_contaminated
from starboard.llm.line_dedup import drop_repeated_lines
from starboard.llm.line_quality import fit_line_model, keep_content
from starboard.llm.near_dedup import drop_near_duplicates
from starboard.llm.tables import read_table, written


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return keep_content(docs, fit_line_model(docs, read_table(spark, data_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them."""
    lines = drop_repeated_lines(docs)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return lines.select(*[n_chars if c == "n_chars" else c for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the digest of what they decode to."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    return byte_bpe.round_trip(docs, ranks).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
