"""Prepare a corpus for training: from raw documents to packed sequences.

Every stage is a function of ``(spark, docs, folder)``; its result is written as Parquet and read
again as the next stage's documents.  All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.llm.mixing import mix_sources
from panelkpi.llm.packing import pack_texts, vocabulary_path
from panelkpi.llm.quality import THRESHOLD, corpus_model, quality_score
from panelkpi.llm.secret_scan import redact
from panelkpi.llm.similarity_join import link_documents
from panelkpi.llm.text import read_table
from panelkpi.operators.joins import broadcast_if_small
from panelkpi.session import output_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones."""
    return docs.where(quality_score(F.col("text"), corpus_model(spark, folder, docs)) >= THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word runs."""
    groups = link_documents(docs, words=5, percent=80)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents until every source has its share."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document, their checksum, and their place in the training sequences."""
    return pack_texts(docs, vocabulary_path()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what each returns is kept in the output folder."""
    docs = read_table(spark, folder, "documents")
    out = output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
