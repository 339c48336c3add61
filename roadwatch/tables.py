"""Loading the tables a job reads from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table.  Loading only declares
the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCIDENTS = "accidents"
GAZETTEER = "gazetteer"
POSTS = "posts"
NYC_COLLISIONS = "nyc_collisions"
ARCHIVE_LINES = "archive_lines"
CORPUS = "corpus"
CORPUS_LABELS = "corpus_labels"
KEYWORD_LISTS = "keyword_lists"
DICTIONARY_WORDS = "dictionary_words"
STOP_WORDS = "stop_words"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))
