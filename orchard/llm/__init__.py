"""Corpus preparation for language-model training.

Each module holds one operation over text, conversation or embedding tables
and a job ``(spark, folder) -> DataFrame`` that applies it to the whole table.
"""
