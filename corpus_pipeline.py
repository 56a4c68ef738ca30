"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is stored and read
again as the next stage's documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import stored, table
from ledgerline.llm.language import known_language_documents
from ledgerline.llm.mixing import mixed_corpus
from ledgerline.llm.near_documents import distinct_documents
from ledgerline.llm.packing import pack_corpus
from ledgerline.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled as good."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and set ``lang`` to the language found."""
    return known_language_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return distinct_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents less than once, once or up to three times, as its weight asks."""
    return mixed_corpus(docs, table(spark, data_dir, "labels"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    # Executors still hold memory of the stages before, so fewer words are remembered than when packing alone.
    return pack_corpus(docs, word_room=48 << 20)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, data_dir)
