"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree of the forest is the list of all signatures in another sorted
order.  Documents that share the first values of that order form a region,
where neighbours share the longest prefixes.  Most links are found in runs of
bounded length along the order; the more documents share a prefix, the longer
the prefix that neighbours in a run have in common.  Then all documents of a
region that are still in different groups are compared, however far apart they
stand.  Every link is confirmed on the full word sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetrecon.llm.grams import mixed
from assetrecon.llm.groups import linked_groups
from assetrecon.llm.tables import load, stored
from assetrecon.llm.words import chunks, release_memory, stretches, text_bytes
from assetrecon.operators.bitmaps import rows_among

WORDS = 5
CLOSEST = 8
RUN_ROWS = 1500
# A row that brings its text counts as one more for each so many bytes, which bounds what a cell holds.
BYTES_PER_ROW = 32 << 10
# Text of pairs that is compared at once.
PAIR_BYTES = 2 << 20
# So many groups of a region longer than a run send their best linked document to all its rows.
HUBS = 4
CELL_ROWS = "region long, doc_id long, group long, signature binary"
FACTORS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Forest:
    """The trees that find documents at least ``percent`` percent alike."""

    percent: int
    trees: int
    depth: int

    @classmethod
    def for_links(cls, percent: int, missed: float = 5e-7, most: int = 28) -> Forest:
        """The deepest of at most ``most`` trees, none of which joins a linked pair with a chance of ``missed``."""
        for depth in range(8, 0, -1):
            trees = math.ceil(math.log(missed) / math.log1p(-((percent / 100) ** depth)))
            if trees <= most:
                return cls(percent, trees, depth)
        raise ValueError(f"documents only {percent} percent alike need more than {most} trees")

    @property
    def values(self) -> int:
        return self.trees * self.depth

    @property
    def least_equal(self) -> float:
        """A link has fewer equal signature values than this with a chance of about one in a million."""
        p = self.percent / 100
        return self.values * p - 4.75 * math.sqrt(self.values * p * (1 - p))

    @property
    def likely_equal(self) -> float:
        """Five of six links have at least so many equal signature values."""
        p = self.percent / 100
        return self.values * p - math.sqrt(self.values * p * (1 - p))

    def linked(self, shared: int, x: int, y: int) -> bool:
        """Whether sets of ``x`` and ``y`` members, ``shared`` of them in both, are alike enough."""
        return 100 * shared >= self.percent * (x + y - shared)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text; empty without words."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    which = coded.indices.to_numpy(zero_copy_only=False)
    filled = np.array([w != "" for w in coded.dictionary.to_pylist()], bool)
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    begin = 0
    for end in ends.tolist():
        own = which[begin:end]
        begin = end
        own = hashes[own[filled[own]]]
        size = min(WORDS, len(own))
        if not size:
            yield own
            continue
        shingle = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            shingle = mixed(shingle + own[i : i + len(shingle)])
        yield np.unique(shingle)


def shared_members(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def signature(shingles: np.ndarray, values: int, part: int = 4096) -> np.ndarray:
    """16 bits of the smallest hash under each of the first ``values`` hash functions."""
    least = np.full(values, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), part):
        np.minimum(least, (shingles[None, at : at + part] * FACTORS[:values, None]).min(axis=1), out=least)
    return mixed(least).astype(np.uint16)


def described(docs: DataFrame, forest: Forest) -> DataFrame:
    """doc_id, n_shingles, a checksum of the shingle set (null without words) and the signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            sets = list(shingle_sets(texts))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s, forest.values).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, signature binary"
    )


def regions(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Rows (region, place, doc_id, signature) for each tree where a document shares its first values with another.

    ``place`` orders a region by the tree's further values.
    """
    bytes_each = 2 * forest.depth
    trees = signatures.select(
        "doc_id", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree"), "signature"
    ).select(
        "doc_id", "tree",
        F.xxhash64("tree", F.substring("signature", F.col("tree") * bytes_each + 1, F.lit(bytes_each))).alias("region"),
    )
    shared = trees.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("region")
    found = stored(rows_among(trees, stored(shared, "shared"), "region"), "shared-rows")
    further = F.concat(
        F.expr(f"substring(signature, (tree + 1) * {bytes_each} + 1)"), F.expr(f"substring(signature, 1, tree * {bytes_each})")
    )
    return stored(found.join(signatures.select("doc_id", "signature"), "doc_id").select("region", further.alias("place"), "doc_id", "signature"), "regions")


def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Consecutive rows of one region each, at most ``RUN_ROWS``; the next run of a region repeats the last half."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        region = rest["region"].to_numpy()
        cuts = np.flatnonzero(np.diff(region)) + 1
        done = 0
        for end in cuts:
            yield from pieces_of(rest.iloc[done:end])
            done = end
        rest = rest.iloc[done:]
        while len(rest) > RUN_ROWS:
            yield rest.iloc[:RUN_ROWS]
            rest = rest.iloc[RUN_ROWS // 2 :]
    if rest is not None:
        yield from pieces_of(rest)


def pieces_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for at in range(0, max(len(rows) - RUN_ROWS // 2, 1), RUN_ROWS // 2):
        yield rows.iloc[at : at + RUN_ROWS]


def in_order(rows: DataFrame) -> DataFrame:
    order = ["region", "place", "doc_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def dealt(rows: DataFrame, weight: str = "1") -> DataFrame:
    """``rows`` dealt into cells of about ``RUN_ROWS`` at most, in which any two rows of a region and different groups meet.

    ``weight`` says how many rows each one counts for.  A cell's number
    replaces the region.  A longer region's rows are dealt into blocks, and
    those outside its largest group into blocks of their own; each block of the
    one kind shares a cell with each of the other.  Regions of one group have
    nothing left to compare and are left out.
    """
    groups = rows.groupBy("region", "group").agg(F.sum(F.expr(weight)).alias("n"))
    sizes = groups.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where("n > main.n")
    sizes = stored(sizes, "region-sizes")  # so that the join below meets plain shuffles, which Spark splits where a region is large
    block = RUN_ROWS // 2
    blocks, outer = F.ceil(F.col("n") / block), F.ceil((F.col("n") - F.col("main.n")) / block)
    zero = F.lit(0).cast("long")
    cell = lambda i, j: F.xxhash64("region", i, j)
    own, own_outer = F.pmod(F.xxhash64("doc_id"), blocks), F.pmod(F.xxhash64("doc_id", F.lit(1)), outer)
    as_member = F.transform(F.sequence(zero, outer - 1), lambda i: cell(i, own))
    as_outer = F.when(F.col("group") != F.col("main.group"), F.transform(F.sequence(zero, blocks - 1), lambda j: cell(own_outer, j)))
    cells = F.when(F.col("n") <= RUN_ROWS, F.array("region")).otherwise(
        F.array_distinct(F.concat(as_member, F.coalesce(as_outer, F.array().cast("array<bigint>"))))
    )
    others = [c for c in rows.columns if c not in ("region", "place")]
    return rows.join(sizes, "region").select(F.explode(cells).alias("region"), *others)


def by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("region").sortWithinPartitions("region")


def cells_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one cell each."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        done = 0
        for end in np.flatnonzero(np.diff(rest["region"].to_numpy())) + 1:
            yield rest.iloc[done:end]
            done = end
        rest = rest.iloc[done:]
    if rest is not None:
        yield rest


def alike_in(run: pd.DataFrame, forest: Forest, once: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of a run: its place, the places of other groups' rows that may be linked, and their likeness.

    With ``once`` each pair comes once, and rows of the largest group come only as others.
    """
    groups = run["group"].to_numpy()
    if len(run) < 2 or (groups == groups[0]).all():
        return
    values = np.frombuffer(b"".join(run["signature"]), np.uint16).reshape(len(run), forest.values)
    names, counts = np.unique(groups, return_counts=True)
    main = (groups == names[counts.argmax()]) & once
    for i in np.flatnonzero(~main).tolist():
        equal = (values == values[i]).sum(axis=1)
        others = np.flatnonzero((equal >= forest.least_equal) & (groups != groups[i]))
        if once:
            others = others[(others > i) | main[others]]
        if len(others):
            yield i, others, equal[others]


def first_shared_tree(values: np.ndarray, others: np.ndarray, forest: Forest) -> np.ndarray:
    """The first tree in which each of ``others`` has the same leading values as ``values``; the tree count if none."""
    same = (others == values).reshape(len(others), forest.trees, forest.depth).all(axis=2)
    return np.where(same.any(axis=1), same.argmax(axis=1), forest.trees)


def own_tree(values: np.ndarray, forest: Forest) -> int | None:
    """The first tree whose leading values all rows share; None where two regions' numbers are equal by chance."""
    common = (values == values[0]).all(axis=0).reshape(forest.trees, forest.depth).all(axis=1)
    return int(common.argmax()) if common.any() else None


def closest_pairs(rows: DataFrame, forest: Forest) -> DataFrame:
    """Pairs (a, b) that probably link documents: in each run as few as join those most like each other.

    Documents that share several regions are paired in the first tree's only.
    """

    def pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(frames):
            run = run.sort_values("doc_id")  # the same choice in every tree
            ids, joined, found = run["doc_id"].to_numpy(), np.arange(len(run)), []
            values = np.frombuffer(b"".join(run["signature"]), np.uint16).reshape(len(run), forest.values)
            tree = own_tree(values, forest)
            for i, others, equal in alike_in(run, forest):
                others = others[np.argsort(-equal, kind="stable")[: min(CLOSEST, int((equal >= forest.likely_equal).sum()))]]
                for j in others.tolist():
                    if joined[i] != joined[j]:
                        joined[joined == joined[j]] = joined[i]
                        if tree is None or first_shared_tree(values[i], values[j : j + 1], forest)[0] == tree:
                            found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
        release_memory()

    return in_order(rows).select("region", "doc_id", "group", "signature").mapInPandas(pair, "a long, b long").distinct()


def hub_pairs(rows: DataFrame, links: DataFrame, forest: Forest) -> DataFrame:
    """Pairs (a, b) of documents in regions longer than a run with the best linked documents of other groups there.

    An original with very many copies is not in a run with each of them; this
    joins most of them to it at once, which leaves few rows to compare in full.
    """
    long = stored(rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > RUN_ROWS).select("region"), "long-regions")
    linked = links.select(F.col("a").alias("doc_id")).union(links.select("b")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("links"))
    best = (
        rows.join(long, "region").join(linked, "doc_id")
        .groupBy("region", "group").agg(F.max(F.struct("links", "doc_id", "signature")).alias("hub"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("region").orderBy(F.desc("hub")))).where(F.col("rank") <= HUBS)
        .select("region", F.col("group").alias("hub_group"), F.col("hub.doc_id").alias("hub"), F.col("hub.signature").alias("hub_signature"))
    )
    met = rows.join(stored(best, "hubs"), "region").where("group != hub_group").select("doc_id", "signature", "hub", "hub_signature")

    def pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x, y = (np.frombuffer(b"".join(frame[c]), np.uint16).reshape(len(frame), forest.values) for c in ("signature", "hub_signature"))
            close = frame[(x == y).sum(axis=1) >= forest.least_equal]
            yield pd.DataFrame({"a": close[["doc_id", "hub"]].min(axis=1), "b": close[["doc_id", "hub"]].max(axis=1)})
        release_memory()

    return met.mapInPandas(pair, "a long, b long").distinct()


def contested(rows: DataFrame, forest: Forest) -> DataFrame:
    """The rows of each cell that may still be linked with one of another group there.

    Documents that share several regions are compared in the first tree's only.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in cells_of(frames):
            values = np.frombuffer(b"".join(run["signature"]), np.uint16).reshape(len(run), forest.values)
            tree, places = own_tree(values, forest), []
            for i, others, _ in alike_in(run, forest, once=True):
                if tree is not None:
                    others = others[first_shared_tree(values[i], values[others], forest) == tree]
                if len(others):
                    places.append(np.append(others, i))
            if places:
                yield run.iloc[np.unique(np.concatenate(places))]
        release_memory()

    return by_cell(dealt(rows).select("region", "doc_id", "group", "signature")).mapInPandas(find, CELL_ROWS)


def texts_of(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and text of the documents in the stored table ``needed``; the other texts stay where they are."""
    return rows_among(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), needed, "doc_id").dropDuplicates(["doc_id"])


def links_between_groups(rows: DataFrame, docs: DataFrame, forest: Forest) -> DataFrame:
    """Confirmed links (a, b) that join different groups.

    Only contested documents bring their texts, and only to the cells where
    they are contested; every possible link is checked there, so no pairs are
    written out.  Two groups that a cell has joined are not compared any
    further there.
    """
    left = stored(contested(rows, forest), "contested")
    texts = stored(texts_of(left, docs).withColumn("octets", F.octet_length("text")), "texts")
    # Cells with long texts are dealt out once more.
    cells = dealt(left.join(texts.select("doc_id", "octets"), "doc_id"), f"1 + octets div {BYTES_PER_ROW}").drop("octets")
    with_text = by_cell(stored(cells, "text-cells").join(texts.drop("octets"), "doc_id"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in cells_of(frames):
            ids, groups, sets, found = run["doc_id"].to_numpy(), run["group"].to_numpy().copy(), {}, []
            values = np.frombuffer(b"".join(run["signature"]), np.uint16).reshape(len(run), forest.values)
            tree = own_tree(values, forest)

            def words(i: int) -> np.ndarray:
                if i not in sets:
                    sets[i] = next(shingle_sets(pa.array([run["text"].iloc[i]])))
                return sets[i]

            for i, others, _ in alike_in(run, forest, once=True):
                if tree is not None:
                    others = others[first_shared_tree(values[i], values[others], forest) == tree]
                for j in others.tolist():
                    if groups[i] != groups[j]:
                        x, y = words(i), words(j)
                        if forest.linked(shared_members(x, y), len(x), len(y)):
                            found.append((ids[i], ids[j]))
                            groups[groups == groups[j]] = groups[i]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
        release_memory()

    return with_text.select("region", "doc_id", "group", "signature", "text").mapInPandas(link, "a long, b long").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, forest: Forest) -> DataFrame:
    """The pairs whose full shingle sets are alike enough for a link."""
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = stored(texts_of(stored(needed, "needed"), docs), "texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, length in stretches(text_bytes(batch["text_a"]) + text_bytes(batch["text_b"]), PAIR_BYTES):
                part = batch.slice(at, length)
                ok = []
                for x, y in zip(shingle_sets(part["text_a"]), shingle_sets(part["text_b"])):
                    ok.append(forest.linked(shared_members(x, y), len(x), len(y)))
                yield part.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))
        release_memory()

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with each document's group; one without links is its own."""
    return rows.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "region", "place", "doc_id", "signature", F.coalesce("group", "doc_id").alias("group")
    )


def near_copies(docs: DataFrame, percent: int) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles are at least
    ``percent`` percent alike; component_id is the smallest doc_id that links lead to.  Equal sets
    are linked through one of them.  Of the others, each document is first
    compared with the ones most like it; then every possible link that would
    still join two groups is checked, so the groups are complete.  Null, empty
    and wordless texts have no shingles and stand alone.
    """
    forest = Forest.for_links(percent)
    rows = stored(described(docs, forest), "signatures")
    # Equal sets have equal signatures.
    classes = stored(
        rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_doc"), F.first("signature").alias("signature")),
        "classes",
    )
    found = regions(classes.where("first_doc is not null").select(F.col("first_doc").alias("doc_id"), "signature"), forest)
    alone = found.withColumn("group", F.col("doc_id"))
    links = stored(confirmed(stored(closest_pairs(alone, forest), "pairs"), docs, forest), "links")
    groups = linked_groups(links)
    grouped = stored(with_groups(found, groups), "grouped")
    to_hubs = stored(hub_pairs(grouped, links, forest), "hub-pairs")
    if to_hubs.take(1):
        links = stored(links.union(confirmed(to_hubs, docs, forest)), "hub-links")
        groups = linked_groups(links)
        grouped = stored(with_groups(found, groups), "regrouped")
    more = stored(links_between_groups(grouped, docs, forest), "more-links")
    groups = linked_groups(links.union(more)) if more.take(1) else groups
    components = stored(
        classes.join(groups, F.col("first_doc") == F.col("node"), "left").select("set_key", F.coalesce("group", "first_doc").alias("component_id")),
        "components",
    )
    return (
        rows.select("doc_id", "n_shingles", "set_key").join(components, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, linked at 85 percent; see ``near_copies``."""
    return near_copies(load(spark, folder, "documents").select("doc_id", "text"), 85)
