"""Near duplicates: a join of documents on the Jaccard similarity of their word n-grams.

A document is the set of its distinct 5-word shingles, and two documents link when they share at least
80 % of the shingles of both. The join is size-aware and exact:

1. Shingle hashes are grouped by value; only shingles of several documents can be shared. A document
   with too few of those cannot link and leaves early. Equal sets go on as one.
2. The shingles left are ordered from rare to common. Two linked sets share at least one of their first
   ``p`` shingles and two of their first ``p + 1``. Small sets enumerate those pairs; large sets, for which
   the pairs would cost more than they save, look their first shingles up in inverted lists. The boundary
   between small and large is the one with the least total cost.
3. The sets that meet under a key are compared with the first of them. Sets that link to it are connected
   and need no comparison with each other; every other one is compared exactly with all that met there,
   in blocks, by scanning the inverted lists of a block.
   These links connect all that belongs together, but are not yet all links.
4. Their connected components give each document its component.
5. Linked sets are always in one component. All sets of a component are compared there, each pair once and
   in blocks, and every document gets the number of documents that it links with. No pair is written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.components import components
from marketlens.llm.store import last_table_only, read_documents, record_batch, release_shuffles, slices, stored, whole_text

WORDS = 5
PERCENT = 80
BUCKET = 1_000_000  # expected shingles that are grouped at once
CHUNK = 12  # bits of the row number: so many documents get their shared shingles back at once
COMPARISON = 4  # cost of a possible comparison of two sets, in keys
BLOCK = 256  # sets whose inverted lists are held at once
NO_ID = 2**63 - 1
MARKER = 0xFFFF  # in the place of a document: others are known to hold the shingle

# Odd multipliers for the places of a shingle's words, and one for the length of shorter texts.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
MIXERS = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)  # odd, with evenly spread bits

PAGES = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("kind", pa.int32()), ("hashes", pa.binary()),
                   ("owners", pa.binary())])
INFO, SHARED, OPEN = 0, 1, 2  # kinds of pages
SETS = pa.schema([*[(name, pa.int64()) for name in ("row", "doc_id", "tag", "n", "sum_a", "sum_b")],
                  ("hashes", pa.list_(pa.int64()))])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
COUNTS = pa.schema([("row", pa.int64()), ("links", pa.int64())])


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, ordered by hash, and the index of the text.

    Words are runs of characters other than 0x20 and 0x09 to 0x0D, with A-Z in lower case. A text of fewer
    than five words has its whole word sequence as one shingle; one without words has none."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashed = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy()
    filled = (distinct != "")[codes]
    words, owner = hashed[codes][filled], owner[filled]

    count = max(0, len(words) - WORDS + 1)
    full = owner[:count] == owner[len(owner) - count:]
    hashes = sum(words[k:k + count] * PLACES[k] for k in range(WORDS))[full] if count else words[:0]
    per_text = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(per_text) - per_text
    short = np.flatnonzero((per_text > 0) & (per_text < WORDS))
    whole = per_text[short].astype(np.uint64) * PLACES[WORDS]
    for k in range(WORDS - 1):
        there = per_text[short] > k
        whole[there] += words[first[short[there]] + k] * PLACES[k]
    hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner[:count][full], short])

    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def fingerprints(hashes: np.ndarray, owner: np.ndarray, count: int) -> list[np.ndarray]:
    """Two independent 64-bit sums over the shingles of each of ``count`` sets; equal sets have equal ones.

    A shingle hash is linear in its words, so that texts with the same words in another order can have the same
    total. Each hash is therefore scrambled before it is added."""
    sums = []
    for factor in MIXERS:
        mixed = (hashes ^ (hashes >> np.uint64(32))) * factor
        mixed = (mixed ^ (mixed >> np.uint64(29))) * factor
        total = np.zeros(count, np.uint64)
        np.add.at(total, owner, mixed ^ (mixed >> np.uint64(32)))
        sums.append(total.view(np.int64))
    return sums


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte by byte: the high bytes hardly change and compress well."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _several(hashes: np.ndarray) -> np.ndarray:
    """Which of the sorted ``hashes`` occur more than once."""
    same = hashes[1:] == hashes[:-1]
    return np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(hashes) else np.zeros(0, bool)


def _pages(hashes: np.ndarray, row: np.ndarray) -> Iterator[tuple]:
    """Pages of shared shingles for each chunk of rows; ``hashes`` are sorted."""
    order = np.argsort(row >> CHUNK, kind="stable")
    hashes, row = hashes[order], row[order]
    chunks, starts = np.unique(row >> CHUNK, return_index=True)
    for chunk, a, b in zip(chunks.tolist(), starts, [*starts[1:], len(row)]):
        yield (chunk % 1024, chunk, SHARED, _planes(hashes[a:b]), (row[a:b] & (1 << CHUNK) - 1).astype(np.uint16).tobytes())


def shared_shingles(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Each document's set: row, doc_id, tag, n, a fingerprint (sum_a, sum_b), and the hashes that other
    documents hold too, or null where those are too few for any link.

    Tasks send compact pages of hashes to the bucket of their leading bits, which finds the shared ones and
    sends them back to the chunk of rows that they come from. A hash that several documents of one page hold
    is known to be shared there and then: its documents need no bucket, and only one marker goes there, so
    very common shingles load no bucket with more than an entry per page."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.xxhash64(text).alias("tag"), whole_text(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size / 6 / BUCKET).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, owner = shingle_hashes(batch.column("text"))
            row = batch.column("row").to_numpy()
            n = np.bincount(owner, minlength=len(row))
            info = np.column_stack([row, batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy(), n,
                                    *fingerprints(hashes, owner, len(row))])
            out = [(int(chunk % 1024), int(chunk), INFO, info[row >> CHUNK == chunk].tobytes(), b"")
                   for chunk in np.unique(row >> CHUNK)]
            several = _several(hashes)
            out += _pages(hashes[several], row[owner[several]])
            marker = several.copy()
            marker[1:] &= hashes[1:] != hashes[:-1]
            sent = marker | ~several
            hashes, owner = hashes[sent], np.where(marker, MARKER, owner)[sent].astype(np.uint16)
            cuts = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            out += [(k, int(row[0]), OPEN, _planes(hashes[a:b]), owner[a:b].tobytes())
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield record_batch(out, PAGES)

    def settle(pages: list[tuple]) -> Iterator[tuple]:
        hashes = np.concatenate([_unplanes(h) for _, h, _ in pages])
        owner = np.concatenate([np.frombuffer(o, np.uint16) for _, _, o in pages])
        first = np.repeat([r for r, _, _ in pages], [len(o) // 2 for _, _, o in pages])
        order = np.argsort(hashes)
        hashes, owner, row = hashes[order], owner[order], (first + owner)[order]
        kept = _several(hashes) & (owner != MARKER)
        return _pages(hashes[kept], row[kept])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, pages = None, []
        for batch in batches:
            out = []
            for page in zip(*(c.to_pylist() for c in batch.columns)):
                if page[2] != OPEN:
                    out.append(page)
                    continue
                if page[0] != bucket and pages:
                    out += settle(pages)
                    pages = []
                bucket = page[0]
                pages.append((page[1], *page[3:]))
            if out:
                yield record_batch(out, PAGES)
        if pages and (out := list(settle(pages))):
            yield record_batch(out, PAGES)

    def complete(info: list[bytes], pages: list[tuple]) -> pa.RecordBatch:
        columns = np.concatenate([np.frombuffer(i, np.int64).reshape(-1, 6) for i in info]).T
        place = np.zeros(1 << CHUNK, np.int64)
        place[columns[0] & (1 << CHUNK) - 1] = np.arange(len(columns[0]))
        owner = np.concatenate([place[np.frombuffer(o, np.uint16)] for _, o in pages] or [place[:0]])
        hashes = np.concatenate([_unplanes(h) for h, _ in pages] or [np.zeros(0, np.uint64)])
        count = np.bincount(owner, minlength=len(columns[0]))
        able = (count * 100 >= columns[3] * PERCENT) & (count > 0)
        hashes, owner = hashes[able[owner]], owner[able[owner]]
        ends = np.concatenate([[0], np.cumsum(np.where(able, count, 0))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
            hashes[np.argsort(owner, kind="stable")].view(np.int64)), mask=pa.array(~able))
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], schema=SETS)

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, info, pages = None, [], []
        for batch in batches:
            for _, of, kind, hashes, owners in zip(*(c.to_pylist() for c in batch.columns)):
                if of != chunk and info:
                    yield complete(info, pages)
                    info, pages = [], []
                chunk = of
                if kind == INFO:
                    info.append(hashes)
                else:
                    pages.append((hashes, owners))
        if info:
            yield complete(info, pages)

    kind = from_arrow_schema(PAGES)
    found = (rows.mapInArrow(send, kind).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(find, kind)
             .repartition("chunk").sortWithinPartitions("chunk", "kind").mapInArrow(give_back, from_arrow_schema(SETS)))
    return stored(found, "shingles")


def candidate_sets(classes: DataFrame) -> DataFrame:
    """Distinct sets that may link: row, n, hashes (shared ones, from rare to common), and first (how many
    of them a linked set must meet)."""
    entries = classes.where("hashes is not null").select("row", "n", F.explode("hashes").alias("hash"))
    common = stored(entries.groupBy("hash").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "common")
    needed = F.ceil(F.col("n") * PERCENT / 100)
    return (entries.join(common, "hash").groupBy("row", "n")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "hash"))).getField("hash").alias("hashes"))
            .withColumn("first", (F.size("hashes") - needed + 1).cast("int")).where("first > 0"))


def small_boundary(sets: DataFrame) -> int:
    """The largest ``first`` of a set that enumerates pairs: the power of two with the least total cost.

    A small set costs a key for each pair. A large one costs, for each shingle that it looks up, a key and a
    possible comparison with the first set of that list."""
    level = F.ceil(F.log2("first")).cast("int")
    costs = {r["level"]: (r["pairs"], r["scan"]) for r in sets.groupBy(level.alias("level")).agg(
        F.sum(F.col("first").cast("double") * (F.col("first") + 1) / 2).alias("pairs"),
        F.sum(F.col("first").cast("double") * COMPARISON).alias("scan")).collect()}
    levels = range(-1, max(costs, default=-1) + 1)
    best = min(levels, key=lambda x: sum(p if k <= x else s for k, (p, s) in costs.items()))
    return 2 ** best if best >= 0 else 0


def meeting_sets(sets: DataFrame) -> DataFrame:
    """(pivot, row): every set with the first set that it meets under some key."""
    small = F.col("first") <= small_boundary(sets)
    head = F.slice("hashes", F.lit(1), F.col("first") + 1)
    pairs = F.flatten(F.transform(head, lambda x, i: F.transform(
        F.slice(head, i + 2, F.size(head)), lambda y: F.xxhash64(x, y))))
    keys = (sets.where(small).select(F.explode(pairs).alias("key"), "row", F.lit(True).alias("compares"))
            .unionByName(sets.select(F.explode(F.slice("hashes", F.lit(1), F.col("first"))).alias("key"), "row",
                                     (~small).alias("compares"))))
    groups = keys.groupBy("key").agg(F.min("row").alias("pivot"), F.max("row").alias("last"),
                                     F.max("compares").alias("compares")).where("pivot < last and compares")
    return keys.select("key", "row").join(groups.select("key", "pivot"), "key").select("pivot", "row").where(
        "pivot != row").distinct()


def _similar(shared, a, b):
    return shared * 100 >= (a + b - shared) * PERCENT


def _inverted(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the ``held`` sets in order, and the set that each belongs to."""
    every = np.concatenate(held)
    order = np.argsort(every)
    return every[order], np.repeat(np.arange(len(held)), [len(h) for h in held])[order]


def _shared(lists: tuple[np.ndarray, np.ndarray], own: np.ndarray, held: int) -> np.ndarray:
    """How many of the hashes ``own`` each of the ``held`` sets has."""
    start, stop = (np.searchsorted(lists[0], own, side) for side in ("left", "right"))
    long = stop - start
    places = np.repeat(start - (np.cumsum(long) - long), long) + np.arange(long.sum())
    return np.bincount(lists[1][places], minlength=held)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a block's sets with all sets of their group; those that connect nothing new are left out."""
    group, held, lists, parent = None, [], None, {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        links = []
        for pivot, block, probe, row, n, hashes in zip(*(batch.column(c) for c in (
                "pivot", "block", "probe", "row", "n", "hashes"))):
            row, n, own = row.as_py(), n.as_py(), hashes.values.to_numpy()
            if (pivot.as_py(), block.as_py()) != group:
                group, held, lists, parent = (pivot.as_py(), block.as_py()), [], None, {}
            if not probe.as_py():
                held.append((row, n, own))
                continue
            if not held:  # no set was dealt to this block
                continue
            if lists is None:
                lists = _inverted([h for _, _, h in held])
                rows, sizes = (np.array([x[k] for x in held]) for k in (0, 1))
            shared = _shared(lists, own, len(held))
            for other in rows[_similar(shared, sizes, n) & (rows != row)].tolist():
                if root(row) != root(other):
                    parent[root(row)] = root(other)
                    links.append((row, other))
        if links:
            yield record_batch(links, LINKS)


def links_between(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets that any chain of links connects."""
    b = sets.select(F.col("row").alias("pivot"), F.col("n").alias("pivot_n"), F.col("hashes").alias("pivot_hashes"))
    stars = stored(meeting_sets(sets).join(sets.select("row", "n", "hashes"), "row").join(b, "pivot").select(
        "pivot", "row", _similar(F.size(F.array_intersect("hashes", "pivot_hashes")), F.col("n"), F.col("pivot_n")
                                 ).alias("linked")), "stars")
    others = stars.where("not linked").groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    met = stars.join(others, "pivot")
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    held = met.where("not linked").select("pivot", block.alias("block"), F.lit(False).alias("probe"), "row")
    probes = met.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                        F.lit(True).alias("probe"), "row")
    compared = (held.unionByName(probes).join(sets.select("row", "n", "hashes"), "row")
                .repartition("pivot", "block").sortWithinPartitions("pivot", "block", "probe")
                .mapInArrow(_compare_blocks, from_arrow_schema(LINKS)))
    return stars.where("linked").select(F.col("pivot").alias("a"), F.col("row").alias("b")).unionByName(compared)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set of two blocks, the number of documents that it links with in the other block."""
    group, held, lists, rows, sizes, copies, links = None, [], None, None, None, None, None
    for batch in batches:
        counts = []
        for root, one, other, probe, row, n, documents, hashes in zip(*(batch.column(c) for c in (
                "root", "one", "other", "probe", "row", "n", "copies", "hashes"))):
            row, n, documents, own = row.as_py(), n.as_py(), documents.as_py(), hashes.values.to_numpy()
            if (root.as_py(), one.as_py(), other.as_py()) != group:
                if lists is not None:
                    counts += zip(rows.tolist(), links.tolist())
                group, held, lists = (root.as_py(), one.as_py(), other.as_py()), [], None
            if not probe.as_py():
                held.append((row, n, documents, own))
                continue
            if not held:  # no set was dealt to the first block
                continue
            if lists is None:
                lists = _inverted([h for *_, h in held])
                rows, sizes, copies = (np.array([x[k] for x in held]) for k in (0, 1, 2))
                links = np.zeros(len(held), np.int64)
            linked = _similar(_shared(lists, own, len(held)), sizes, n)
            if group[1] == group[2]:  # a block with itself: each pair once
                linked &= rows < row
            links[linked] += documents
            counts.append((row, int(copies[linked].sum())))
        if counts:
            yield record_batch(counts, COUNTS)
    if lists is not None:
        yield record_batch(list(zip(rows.tolist(), links.tolist())), COUNTS)


def link_counts(sets: DataFrame, linked: DataFrame, classes: DataFrame) -> DataFrame:
    """(row, links): with how many documents of other sets each set in a component of several links."""
    members = linked.select(F.col("node").alias("row"), "root").unionByName(
        linked.select(F.col("root").alias("row"), "root").distinct())
    blocks = linked.groupBy("root").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "root").select("root", "row", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks"))).alias("met"), "blocks")
    # A block meets each other one once; as the last meeting it meets itself from the second side.
    met = F.when(F.col("met") == F.col("blocks"), F.col("own")).otherwise(F.col("met"))
    tiles = dealt.select("root", "row", F.least("own", met).alias("one"), F.greatest("own", met).alias("other"),
                         ((F.col("own") > met) | (F.col("met") == F.col("blocks"))).alias("probe"))
    return (tiles.join(sets.select("row", "n", "hashes"), "row").join(classes.select("row", "copies"), "row")
            .repartition("root", "one", "other").sortWithinPartitions("root", "one", "other", "probe")
            .mapInArrow(_count_blocks, from_arrow_schema(COUNTS)).groupBy("row").agg(F.sum("links").alias("links")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    count_links: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (the smallest id that links reach), tag, the
    ``xxhash64`` of the text, which tells rows of one id apart, and stays, true for the row of a component
    with the smallest id, then tag. With ``count_links`` also links, the number of other rows that the row
    links with.

    A null or empty text has no shingles, links with nothing and stays. Repeated rows link like copies, and
    those that repeat both id and text stay or go together. A null id counts as the largest. An empty table
    gives no rows."""
    sets = shared_shingles(docs, id_column, text)
    same = ["n", "sum_a", "sum_b"]
    release_shuffles(docs.sparkSession)
    with last_table_only(docs.sparkSession):
        named = _named_classes(sets, same, count_links)
    links = ["links"] if count_links else []
    stays = F.struct("doc_id", "tag") == F.col("least")
    return (sets.join(named, same, "left")
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.nullif(F.coalesce("least.doc_id", "doc_id"), F.lit(NO_ID)).alias("component_id"), "tag",
                    F.coalesce(stays, F.lit(True)).alias("stays"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in links)))


def _named_classes(sets: DataFrame, same: list[str], count_links: bool) -> DataFrame:
    """For each class of equal sets: least, the smallest (doc_id, tag) of its component, and links if asked for."""
    classes = stored(sets.where("n > 0").groupBy(*same).agg(
        F.min("row").alias("row"), F.min(F.struct("doc_id", "tag")).alias("least"),
        F.count(F.lit(1)).alias("copies"), F.any_value("hashes").alias("hashes")), "sets")
    candidates = stored(candidate_sets(classes), "candidates")
    release_shuffles(sets.sparkSession)
    linked = components(links_between(candidates))
    rooted = classes.join(linked, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row"))
    least = rooted.groupBy("root").agg(F.min("least").alias("least"))
    links = []
    if count_links:
        rooted = rooted.join(link_counts(candidates, linked, classes), "row", "left").withColumn(
            "links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        links = ["links"]
    return stored(rooted.select(*same, "root", *links).join(least, "root").drop("root"), "named")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and the number of documents that it links with."""
    return near_duplicates(read_documents(spark, folder), count_links=True).drop("tag", "stays")
