"""From raw documents to packed training sequences.

Stages run in order, each on all that the one before it kept: drop poor text,
keep one of each group of near duplicates, mask personal data, mix the sources
to their weights, pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.llm.common import written
from pitlake.llm.mixing import mix_documents
from pitlake.llm.packing import default_tokenizer, pack_documents
from pitlake.llm.pii import mask_personal_data
from pitlake.llm.quality import keep_good_documents
from pitlake.llm.simhash import drop_near_duplicates
from pitlake.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels of the folder."""
    return keep_good_documents(docs, load(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mask_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without personal data."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source as often as its weight asks; a document taken twice has two rows."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, their sequence and place in it."""
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", mask_persons),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
