"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are compared without white space. A digit is a run of successive UTF-8 bytes. Each round
splits the open groups by their next digit: a group of one text is unique, a text that ends inside
its digit equals the others of its group, and the rest goes on with the next, longer digit. Equality
follows from the bytes alone; no digest decides. Groups are only ever counted, with map-side
aggregation, and the stored counts are joined back. Adaptive execution splits such a join where a group
is large, so a group may hold any share of the rows. After the first round only texts that share a beginning are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.store import read_documents, stored

FIRST_DIGIT, GROWTH = 32, 16
END = 2**31 - 1  # beyond the longest text


def without_space(text: Column) -> Column:
    """The text without the characters 0x20 and 0x09 to 0x0D."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                keep_documents: bool = False) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of the compared text).

    Of equal texts the row with the most code points stays, then the smallest id; of fully
    repeated rows any one. A null text is empty, and empty texts equal each other. A null id comes
    last. With ``keep_documents`` the input row comes along in the struct column ``document``, so
    its column names cannot clash. An empty table gives no rows.
    """
    row = F.struct("*") if keep_documents else F.struct(id_column, text)
    packed = docs.select(row.alias("document"))
    own_text = F.coalesce(F.col("document").getField(text).cast("string"), F.lit(""))
    digit = F.substring(without_space(own_text).cast("binary"), 1, FIRST_DIGIT)
    shared = stored(packed.select(digit.alias("node")).groupBy("node").count().where("count > 1"), "radix-groups")
    compared = without_space(own_text)
    open_group = F.col("count").isNotNull() & (F.octet_length("node") == FIRST_DIGIT)
    first = (packed.withColumn("node", digit).join(shared.hint("merge"), "node", "left")
             .select(F.monotonically_increasing_id().alias("row"),
                     F.col("document").getField(id_column).cast("long").alias("id"),
                     F.length(own_text).alias("chars"), F.sha2(compared.cast("binary"), 256).alias("text_sha256"),
                     *(["document"] if keep_documents else []),
                     "node", F.coalesce("count", F.lit(1)).alias("n"),
                     F.when(open_group, F.substring(compared.cast("binary"), FIRST_DIGIT + 1, END)).alias("rest")))
    rounds = [stored(first, "radix")]
    width = FIRST_DIGIT
    while not (active := rounds[-1].where("rest is not null")).isEmpty():
        width *= GROWTH
        active = active.drop("n").withColumn("digit", F.substring("rest", 1, width))
        groups = stored(active.groupBy("node", "digit").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("next")),
                        "radix-groups")
        split = (active.join(groups.hint("merge"), ["node", "digit"])
                 .withColumn("rest", F.when((F.col("n") > 1) & (F.octet_length("digit") == width),
                                            F.substring("rest", width + 1, END)))
                 .withColumn("node", F.col("next").cast("string").cast("binary")).drop("digit", "next"))
        rounds.append(stored(split.select(rounds[0].columns), "radix"))

    ended = reduce(DataFrame.unionByName, [r.where("rest is null").withColumn("depth", F.lit(k))
                                           for k, r in enumerate(rounds)])
    carried = ["text_sha256", *(["document"] if keep_documents else [])]
    members = ended.where("n > 1")
    stays = stored(members.groupBy("depth", "node").agg(
        F.max(F.struct("chars", (-F.col("id")).alias("id"), (-F.col("row")).alias("row"))).alias("best")), "radix-groups")
    copies = members.join(stays.hint("merge"), ["depth", "node"]).select(
        F.col("id").alias("doc_id"), (-F.col("best.id")).alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == -F.col("best.row")).alias("kept"), *carried)
    unique = ended.where("n = 1").select(F.col("id").alias("doc_id"), F.col("id").alias("keep_id"),
                                         F.col("n").alias("group_size"), F.lit(True).alias("kept"), *carried)
    return unique.unionByName(copies)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies and which one of each group stays."""
    return find_copies(read_documents(spark, folder).select("doc_id", "text"))
