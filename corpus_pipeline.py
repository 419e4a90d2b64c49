"""From raw documents to packed token ids, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on the documents that the
stage before it kept.  Its result is written as Parquet and read again as the
next stage's ``docs``, so a stage that fails is repeated alone.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.decontaminate import drop_contaminated
from orchard.llm.languages import keep_identified, train_language_model
from orchard.llm.mixing import mix_sources
from orchard.llm.neardup import keep_one_of_each_class
from orchard.llm.token_ids import default_tokenizer, read_token_files, write_token_files
from orchard.tables import table
from orchard.workspace import fresh_folder, stored


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a language or several, by a model of the labelled ones."""
    return keep_identified(docs, train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates, that with the least doc_id."""
    return keep_one_of_each_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no item of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write all documents in an order that interleaves the sources at their weights."""
    whole = docs.select("doc_id", "source", F.struct("*").alias("document"))
    order = ["mix.slot", "mix.place"]
    mixed = mix_sources(whole).repartitionByRange(*order).sortWithinPartitions(*order)
    return mixed.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write packed token ids in the order in which the files hold the documents, and describe them."""
    name = F.col("_metadata.file_name")
    placed = docs.select(
        "doc_id", "text", F.length(name).alias("digits"), name.alias("file"), F.col("_metadata.row_index").alias("row")
    )
    out = fresh_folder(spark, "corpus-token-ids")
    write_token_files(placed, ["digits", "file", "row"], default_tokenizer(), out)
    return read_token_files(spark, out)


STAGES = [
    ("language_identification", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
