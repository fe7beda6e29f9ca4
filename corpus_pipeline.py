"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept, and its result is
written to the shared folder and read again, so a lost executor costs part of a
stage at most:

1. toxicity: texts that the classifier finds toxic for their language go;
2. near duplicates: one document of each SimHash group stays;
3. secrets: every secret in a text is replaced by a mark;
4. mixing: documents are repeated until every language of every domain has its
   weight;
5. packing: texts become pieces of token sequences, each with its token ids.

All stages but the last return the columns of the documents. The pieces of a
document that was drawn more than once are told apart by ``draw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm import mixing, packing, secrets, simhash, toxicity
from basketcast.llm.tokens import read_ranks
from basketcast.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels of these documents and keep what isn't toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.hide_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    drawn = "epoch_of_" + "_".join(docs.columns)
    return mixing.mix_corpus(docs, into=drawn).drop(drawn)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_texts(docs, read_ranks(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
