"""A Merkle manifest: one digest that stands for a whole table, and a proof for every row.

Rows are the leaves of one tree per group, in order. On every level, the first node of each run of eight computes the
indices of its siblings, an equijoin fetches them, and that node emits the parent. The tops of the groups form one more
tree, whose top is the root. The proof of a row holds the siblings on its way up. Anyone with a row, its proof and the
root can tell whether the row has changed, without the rest of the table.

No task holds more than a run of nodes. Each level is stored, and has an eighth of the nodes of the level below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import stored
from marketlens.operators.ordering import with_global_position

RUN = 8
PROOF = "array<struct<before:string,after:string>>"  # by level: the digests to the left and to the right


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row's values, each as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _runs(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes`` (tree, idx, n, digest), each with the digests of its children."""
    last = F.least(F.col("idx") + RUN, F.col("n")) - 1
    first = nodes.where(F.col("idx") % RUN == 0).select(
        "tree", "n", (F.col("idx") / RUN).cast("long").alias("parent"), F.explode(F.sequence("idx", last)).alias("idx"))
    children = F.array_sort(F.collect_list(F.struct("idx", "digest"))).getField("digest")
    return (first.join(nodes.drop("n"), ["tree", "idx"]).groupBy("tree", "parent", "n").agg(children.alias("children"))
            .select("tree", F.col("parent").alias("idx"), F.ceil(F.col("n") / RUN).alias("n"), "children",
                    digest(F.array_join("children", "")).alias("digest")))


def _below(nodes: DataFrame, runs: DataFrame | None) -> DataFrame:
    """``nodes`` with their proof, given their ``runs`` with the proofs of these. A top node has an empty proof."""
    if runs is None:
        return nodes.withColumn("proof", F.array().cast(PROOF))
    above = runs.select("tree", F.col("idx").alias("_run"), F.col("children").alias("_children"), F.col("proof").alias("_above"))
    slot = (F.col("idx") % RUN).cast("int")
    step = F.struct(F.array_join(F.slice("_children", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("_children", slot + 2, F.lit(RUN)), "").alias("after"))
    return (nodes.withColumn("_run", F.floor(F.col("idx") / RUN)).join(above, ["tree", "_run"], "left")
            .withColumn("proof", F.when(F.col("_children").isNull(), F.array().cast(PROOF))
                        .otherwise(F.concat(F.array(step), F.col("_above"))))
            .drop("_run", "_children", "_above"))


def grow_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their proofs, and the top (tree, digest) of each tree.

    ``leaves`` is a stored table with tree, idx (from 0, without gaps), n (the leaves of the tree), digest and any
    other columns."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes, levels, tops = leaves.select("tree", "idx", "n", "digest"), [], []
    while True:
        tops.append(nodes.where("n = 1").select("tree", "digest"))
        if most <= 1:
            break
        levels.append(stored(_runs(nodes.where("n > 1")), "runs"))
        nodes, most = levels[-1].drop("children"), -(-most // RUN)
    proved = reduce(lambda above, runs: _below(runs, above), reversed(levels), None)
    return _below(leaves, proved), reduce(DataFrame.unionByName, tops)


def build_manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """``rows`` with subroot (the top of the group's tree), root and proof.

    ``rows`` has the digest of each row in the column ``digest`` (see ``row_digest``), a group and an order column,
    and may have others but for tree, idx, n, subroot, root and proof. Groups are in bytewise order, null first. Rows
    that share a place in the order are put in the order of their digests, so repeated rows do not make the root
    depend on chance; a null in the order column comes first. An empty table gives no rows."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())  # spreads repeated rows
    placed = with_global_position(tied, [(group, True), (order, True), ("digest", True), ("_tie", True)]).drop("_tie")
    groups = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_pos").alias("tree"), F.count(F.lit(1)).alias("n"))
    leaves = stored(placed.join(groups, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        "idx", F.col("_pos") - F.col("tree")).drop("_pos", "_group"), "leaves")
    proved, subroots = grow_trees(leaves)

    # Trees are numbered by their first row, so their numbers have the order of the groups.
    ordered = with_global_position(subroots.withColumnRenamed("tree", "group"), [("group", True)])
    tops = stored(ordered.select("group", "digest", F.lit(0).cast("long").alias("tree"), (F.col("_pos") - 1).alias("idx"),
                                 F.lit(ordered.count()).cast("long").alias("n")), "subroots")
    crowned, root = grow_trees(tops)
    upper = crowned.join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("_upper"))
    return (proved.join(upper, "tree").withColumn("proof", F.concat("proof", "_upper"))
            .drop("tree", "idx", "n", "_upper"))


def folded_root(row: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a row's digest and its proof; it equals the true root if the row is unchanged."""
    row = F.col(row) if isinstance(row, str) else row
    return F.aggregate(proof, row, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(proof: str | Column = "proof") -> Column:
    """The digest of all siblings in a proof, from the leaves up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
