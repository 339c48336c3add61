"""From raw documents to sharded training data.

Each stage gets the documents that the stage before it kept, as a Parquet
table, and passes on the documents it keeps.  ``run`` applies them all to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm import decontamination, mixing, sharding, simhash, toxicity
from roadwatch.llm.common import stored
from roadwatch.llm.jobs import table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, accepts."""
    return toxicity.without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark`` items."""
    return decontamination.without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or cut so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharding.place_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sharded training documents from the tables in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
