"""Operators that prepare large text collections as training data: personal
data search, quality rules, de-duplication, decontamination, language-model
scores, toxicity, token counts, source mixing and sharding.

Every operator takes DataFrames, keeps its state in Spark tables and returns
one row per document (or span, block or shard).  ``roadwatch.llm.jobs`` runs
them over a folder of tables.
"""
