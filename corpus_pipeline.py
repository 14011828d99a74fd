"""Prepare a corpus for language-model training: from raw documents to packed token windows.

Each stage takes all documents that the one before it kept. Between stages they are written to
the folder that the cluster shares and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.llm.exact_dedup import drop_exact_duplicates
from budgetlens.llm.jaccard_join import drop_near_duplicates
from budgetlens.llm.jobs import tokenizer_file
from budgetlens.llm.source_mix import in_mixed_order
from budgetlens.llm.storage import stored
from budgetlens.llm.toxicity import THRESHOLD, learn_lexicon, toxicity
from budgetlens.llm.window_packing import pack_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn a lexicon from the labelled documents and drop those that score as toxic."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(lexicon) < F.lit(THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves their sources to target weights."""
    return in_mixed_order(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training windows, numbered along the mixture; one row per piece of a document.

    A written table is not read in the order of its rows, so the documents are put in mixed order here again.
    """
    return pack_documents(in_mixed_order(docs), tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
