"""Hard negatives: rows of another label that score almost as high with an anchor as rows of its own label.

Scores are integer inner products. Anchors meet all rows in tiles: a task holds some anchors, lets its share of the rows
pass by, and keeps for each anchor only rows that can be in the result. What is kept is shuffled by anchor and sorted
by anchor, descending score and id. A reader then goes once through that order: a positive opens a window, and every
later negative falls into the windows that are still open, so no anchor is ever held in memory.

1. In a first pass the tiles give each anchor's best positives.
2. Their scores bound the windows, for which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import record_batch, stored

SCALE = 256
ANCHORS = 1024  # held at once
ROWS = 10_000_000  # that pass by in one task, at most
AT_ONCE = 4096  # rows that are multiplied at once
EXACT = 2**53  # integers below this are exact in floating point
LEAST, MOST = -2**63, 2**63 - 1

KEPT = pa.schema([(name, pa.int64()) for name in ("anchor", "score", "id")])
FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id")] + [("rank", pa.int32())]
                  + [(name, pa.int64()) for name in ("negative_id", "positive_score", "negative_score")])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those outside the range of a long count as its nearest end."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LEAST + 1, MOST).astype(np.int64)


def _first(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each owner, by descending score and then id."""
    order = np.lexsort((ids, -score, owner))
    owners = owner[order]
    start = np.searchsorted(owners, owners)
    return order[np.arange(len(order)) - start < k]


def _keep(held: tuple, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, k: int) -> tuple:
    """Add those of a block's rows that ``fits`` allows to the ``held`` entries (owner, score, id) if they are among
    the first ``k`` of their owner."""
    scores = np.where(fits, scores, LEAST)
    if scores.shape[1] > k:  # equal scores all stay until ids decide
        fits &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    owner, place = np.nonzero(fits)
    joined = [np.concatenate(pair) for pair in zip(held, (owner, scores[owner, place], ids[place]))]
    first = _first(*joined, k)
    return tuple(column[first] for column in joined)


def usable_rows(vectors: DataFrame, id_column: str, label: str, vector: str) -> DataFrame:
    """id, label and v of the rows that take part: nothing null or non-finite, and of the usual length.

    Of different rows under one id, the one with the smallest label and vector counts."""
    v = F.col(vector).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), v.alias("v"))
                            .alias("row")).where(
        F.col("id").isNotNull() & F.col("row.label").isNotNull() & F.col("row.v").isNotNull()
        & F.forall("row.v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = usable.groupBy(F.size("row.v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (usable.where(F.size("row.v") == (usual["size"] if usual else 0)).groupBy("id")
            .agg(F.min("row").alias("row")).select("id", "row.*"))


def _in_tiles(anchors: DataFrame, rows: DataFrame, keep: Callable) -> DataFrame:
    """Let all ``rows`` pass by all ``anchors`` (with a list of scores in ``bounds``), in blocks.

    ``keep(held, scores, owner labels and ids, bounds, labels, ids)`` returns what a block adds to the kept entries."""
    spark = rows.sparkSession
    teams = -(-anchors.count() // ANCHORS) or 1
    shares = max(-(-rows.count() // ROWS), -(-3 * spark.sparkContext.defaultParallelism // teams))

    def each(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def dealt(count: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, group = None, [], None

        def result() -> Iterator[pa.RecordBatch]:
            if group is not None and len(group["held"][0]):
                owner, score, ids = group["held"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (group["ids"][owner % len(group["ids"])], score, ids)], schema=KEPT)

        for batch in batches:
            team, share, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("team", "share", "asks"))
            cuts = np.flatnonzero(np.diff(team) | np.diff(share) | np.diff(asks.astype(int))) + 1
            for a, b in zip([0, *cuts], [*cuts, len(team)]):
                if a == b:
                    continue
                if (team[a], share[a]) != tile:
                    yield from result()
                    tile, parts, group = (team[a], share[a]), [], None
                if asks[a]:
                    parts.append(batch.slice(a, b - a))
                    continue
                if not parts:
                    continue
                if group is None:
                    whole = pa.Table.from_batches(parts).combine_chunks()
                    group = {"ids": whole["id"].to_numpy(), "labels": whole["label"].to_numpy(), "v": _whole(whole["v"]),
                             "bounds": whole["bounds"].to_pylist(), "held": (np.zeros(0, np.int64),) * 3}
                for at in range(a, b, AT_ONCE):
                    block = batch.slice(at, min(AT_ONCE, b - at))
                    ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
                    group["held"] = keep(group, inner_products(group["v"], _whole(block.column("v"))), labels, ids)
        yield from result()

    no_bounds = F.lit(None).cast("array<long>").alias("bounds")
    met = (anchors.select(dealt(teams, "team"), each(shares, "share"), F.lit(True).alias("asks"), "id", "label", "v", "bounds")
           .unionByName(rows.select(each(teams, "team"), dealt(shares, "share"), F.lit(False).alias("asks"), "id", "label", "v",
                                    no_bounds)))
    return (met.repartition("team", "share").sortWithinPartitions("team", "share", F.desc("asks"))
            .mapInArrow(compare, "anchor long, score long, id long"))


def _whole(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as a matrix of whole numbers, each component scaled and rounded down."""
    flat = pa.chunked_array(column.chunks if isinstance(column, pa.ChunkedArray) else [column])
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks])
    return np.floor(SCALE * values.reshape(len(column), -1))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   id_column: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives of each anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``is_anchor`` is a condition on the column ``id``. An anchor's positives are its first rows of the same label, by
    score, then id. Each of them gets the first rows of other labels that score no higher than it and at least
    ``percent`` of its score. Rows with a null or non-finite value take no part, nor do vectors of an unusual length;
    repeated rows count once. Without rows, anchors, positives or negatives the result is empty."""
    rows = stored(usable_rows(vectors, id_column, label, vector), "rows")
    anchors = rows.where(is_anchor)

    def best(group: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> tuple:
        fits = (group["labels"][:, None] == labels) & (group["ids"][:, None] != ids)
        return _keep(group["held"], scores, ids, fits, positives)

    def close(group: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> tuple:
        """Every anchor owns several windows; entry ``w * anchors + k`` is window ``w`` of anchor ``k``."""
        other, held = group["labels"][:, None] != labels, group["held"]
        for w in range(positives):
            bounds = [b[w] if len(b) > w else None for b in group["bounds"]]
            upper = np.array([LEAST if b is None else b for b in bounds])[:, None]
            lower = np.array([MOST if b is None else -(-percent * b // 100) for b in bounds])[:, None]
            mine = held[0] // len(bounds) == w
            own = (held[0][mine] - w * len(bounds), held[1][mine], held[2][mine])
            owner, *rest = _keep(own, scores, ids, other & (scores <= upper) & (scores >= lower), negatives)
            held = tuple(np.concatenate([x[~mine], y]) for x, y in zip(held, (owner + w * len(bounds), *rest)))
        return held

    none = anchors.withColumn("bounds", F.lit(None).cast("array<long>"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id")))
    chosen = stored(_in_tiles(none, rows, best).groupBy("anchor").agg(F.slice(ranked, 1, positives).alias("positives")), "positives")
    bounded = anchors.join(chosen, F.col("id") == F.col("anchor")).select(
        "id", "label", "v", F.transform("positives", lambda p: -p["below"]).alias("bounds"))
    opening = chosen.select("anchor", F.explode("positives").alias("p")).select(
        "anchor", F.col("p.below").alias("below"), F.lit(False).alias("negative"), F.col("p.id").alias("id"))
    falling = _in_tiles(bounded, rows, close).distinct().select("anchor", (-F.col("score")).alias("below"),
                                                                F.lit(True).alias("negative"), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for of, below, negative, row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "below", "negative", "id"))):
                if of != anchor:
                    anchor, windows = of, []
                if not negative:
                    windows.append([row, -below, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and percent * w[1] <= -100 * below]
                for window in windows:
                    window[2] += 1
                    found.append((anchor, window[0], window[2], row, window[1], -below))
            if found:
                yield record_batch(found, FOUND)

    # At equal scores positives come first, so that their windows are open.
    return (opening.unionByName(falling).repartition("anchor").sortWithinPartitions("anchor", "below", "negative", "id")
            .mapInArrow(read, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                              "negative_score long"))
