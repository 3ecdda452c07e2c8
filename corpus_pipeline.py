"""From raw documents to packed training sequences.

The stages run one after the other; each is written as Parquet, and the next one reads that:

1. ``language`` leaves out documents without letters and those in which noise (numbers, keys, symbols)
   outweighs every known language by far; without any labelled document only those without letters,
2. ``exact_copies`` keeps one document of each group of equal texts,
3. ``near_copies`` keeps one document of each group of near duplicates,
4. ``packing`` cuts and packs the tokens of the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import find_copies
from marketlens.llm.jaccard_join import near_duplicates
from marketlens.llm.language_id import UNKNOWN, fit_languages, identify
from marketlens.llm.packing import pack_documents
from marketlens.llm.store import last_table_only, read_documents, stored, whole_text
from marketlens.llm.word_tokens import read_definition

LEAST_SHARE = 0.2  # of a document's text in its main language


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose main language makes up at least a fifth of the text.

    Where no document is labelled, no language is known, and every document with a letter stays."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(whole_text().rlike(r"\p{L}"))
    judged = identify(docs, model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SHARE)).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the longest, of each group that differs in white space only."""
    with last_table_only(spark):
        return stored(find_copies(docs, keep_documents=True).where("kept").select("document.*"), "longest-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component.

    A null id counts as the largest. Of different texts under one id only one stays. Rows that repeat both
    id and text count as one document and stay or go together."""
    with last_table_only(spark):
        dropped = stored(near_duplicates(docs).where("not stays").select(
            F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).distinct(), "near-copies")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_id"])
                     & (F.xxhash64(docs["text"]) == dropped["_tag"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 2,048 tokens."""
    return pack_documents(docs, read_definition("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``. Of the tables written on the way the last stays."""
    docs = read_documents(spark, folder)
    with last_table_only(spark) as tidy:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, folder), name.replace("_", "-"))
            tidy()
    return docs
