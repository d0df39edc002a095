"""A Merkle manifest of a document set: one root digest, and a proof for every document.

Leaves are numbered within their language. Aligned builders, each with 512
consecutive leaves by default, hash runs of 8 nodes into their parent and append every node
to a log in the order in which nodes complete: children first, then the parent
(postorder). The builders' roots are the input of the next tier of builders,
until one node per language is left. Those form one more tree, whose top is the
root of the whole manifest.

A node's place in the log follows from the sizes of the subtrees that complete
before it, so readers compute the addresses of a proof's siblings and need no
child or parent links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceboard.llm.storage import Workspace

RUN = 8
LEVELS = 3
DIGEST_BYTES = 32
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
LOG = "tree string, block long, leaves long, start long, nodes binary, closes boolean"
PATHS = "tree string, block long, leaves long, path string"


def place_in_log(level: int, index: np.ndarray | int, leaves: int) -> np.ndarray | int:
    """Where the log of a tree with so many leaves holds a node; the first place is 0.

    ``level`` 0 are the leaves. Counted are the nodes up to this level that end
    with the node's last leaf or before, and the higher ones that end before its first.
    """
    first, last = index * RUN ** level, np.minimum((index + 1) * RUN ** level, leaves)
    place = index * 0 - 1
    for below in range(level + 1):
        place = place - -last // RUN ** below
    above = level + 1
    while RUN ** above <= leaves:
        place = place + first // RUN ** above
        above += 1
    return place


def width(level: int, leaves: int) -> int:
    """Nodes of a level."""
    return -(-leaves // RUN ** level)


def parent(nodes: str) -> str:
    """The digest of a run of nodes, all as hex text."""
    return hashlib.sha256(nodes.encode()).hexdigest()


def leaf_digest(values: dict[str, Column | str] | None = None) -> Column:
    """The leaf of a document: its fields, each with its length, so that no two rows read alike."""
    fields = []
    for name in LEAF_COLUMNS:
        value = (values or {}).get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*fields), 256))


def number_leaves(leaves: DataFrame, order: list[str], space: Workspace, name: str) -> DataFrame:
    """Add ``index``, a leaf's place in its ``tree``, and ``leaves``, the tree's number of leaves.

    Sorted ranges are stored, then counted; no tree is gathered in one task.
    """
    by = ["tree", *order]
    ranges = space.save(leaves.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")), f"{name}-sorted")
    parts = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.expr("sum(n) OVER (PARTITION BY tree ORDER BY part) - n - first").alias("shift"), F.expr("sum(n) OVER (PARTITION BY tree)").alias("leaves"))
    return ranges.join(parts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _hex(nodes: pa.Array) -> list[str]:
    return [value.hex() for value in nodes.to_pylist()]


def _builder(tier: int, levels: int):
    """Builds the subtree over one block of a tier's nodes; the lowest tier also logs its leaves."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        leaves, first = table.column("leaves")[0].as_py(), table.column("index")[0].as_py()
        row, level, index = _hex(table.column("digest")), tier * levels, first
        places, digests = [], []
        while True:
            if level > tier * levels or tier == 0:
                places.append(place_in_log(level, np.arange(index, index + len(row)), leaves))
                digests += row
            if level == (tier + 1) * levels or width(level, leaves) == 1:
                break
            row, level, index = [parent("".join(row[i:i + RUN])) for i in range(0, len(row), RUN)], level + 1, index // RUN
        places = np.concatenate(places)
        order = np.argsort(places)
        places, nodes = places[order], np.frombuffer(bytes.fromhex("".join(digests)), dtype=np.uint8).reshape(-1, DIGEST_BYTES)[order]
        cuts = np.flatnonzero(np.diff(places) != 1) + 1
        starts = places[np.concatenate([[0], cuts])]
        return pa.table({"tree": pa.repeat(table.column("tree")[0], len(starts)), "block": pa.repeat(pa.scalar(first // RUN ** levels), len(starts)), "leaves": pa.repeat(pa.scalar(leaves), len(starts)),
                         "start": starts, "nodes": pa.array([part.tobytes() for part in np.split(nodes, cuts)], pa.binary()), "closes": np.arange(len(starts)) == len(starts) - 1})

    return build


def append_log(leaves: DataFrame, space: Workspace, name: str, levels: int = LEVELS) -> list[DataFrame]:
    """Build the trees over ``tree, index, leaves, digest``; returns the log, a table per tier.

    Each row holds the nodes from one place of a tree's log on. ``closes`` marks the
    row whose last node is its builder's root.
    """
    span = RUN ** levels
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    tiers, nodes = [], leaves.select("tree", "index", "leaves", "digest")
    while not tiers or most > span ** len(tiers):
        built = nodes.groupBy("tree", F.floor(F.col("index") / span)).applyInArrow(_builder(len(tiers), levels), LOG)
        tiers.append(space.save(built, f"{name}-log-{len(tiers)}"))
        nodes = closing_nodes(tiers[-1]).where(F.col("leaves") > span ** len(tiers)).withColumnRenamed("block", "index")
    return tiers


def closing_nodes(log: DataFrame) -> DataFrame:
    """The roots of one tier's builders."""
    return log.where("closes").select("tree", "block", "leaves", F.expr(f"substring(nodes, -{DIGEST_BYTES})").alias("digest"))


def _topped(tier: int, levels: int) -> Column:
    """Trees whose top is built in this tier."""
    span = RUN ** levels
    return (F.col("leaves") <= span ** (tier + 1)) & (F.col("leaves") > (span ** tier if tier else 0))


def tops(tiers: list[DataFrame], levels: int = LEVELS) -> DataFrame:
    """``tree, digest``: the root of each tree."""
    found = [closing_nodes(log).where(_topped(t, levels)).select("tree", "digest") for t, log in enumerate(tiers)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


class Siblings:
    """Reads the siblings of one block's nodes from its part of the log, by computed places."""

    def __init__(self, tier: int, levels: int, block: int, leaves: int, rows: list[dict]):
        stored = {}
        for row in rows:
            for i in range(len(row["nodes"]) // DIGEST_BYTES):
                stored[row["start"] + i] = row["nodes"][i * DIGEST_BYTES:(i + 1) * DIGEST_BYTES].hex()
        self.levels, self.bases = [], []
        end = (tier + 1) * levels
        for level in range(tier * levels, end):
            if width(level, leaves) == 1:
                break
            base = block * RUN ** (end - level)
            ends = min(base + RUN ** (end - level), width(level, leaves))
            self.levels.append([stored[p] for p in place_in_log(level, np.arange(base, ends), leaves).tolist()])
            self.bases.append(base)

    def path(self, index: int) -> str:
        """The siblings of a node of the lowest level and of its ancestors; ``.`` stands for the node itself."""
        steps = []
        for nodes, base in zip(self.levels, self.bases):
            at = index - base
            run = at - at % RUN
            steps.append("".join(nodes[run:at]) + "." + "".join(nodes[at + 1:run + RUN]))
            index //= RUN
        return "/".join(steps)


def fold(node: str, path: str) -> str:
    """The root that follows from a node and its proof."""
    for step in path.split("/") if path else []:
        node = parent(step.replace(".", node))
    return node


def _joined(low: str, high: str | None) -> str:
    return f"{low}/{high}" if low and high else low or high or ""


def _upper_paths(tier: int, levels: int):
    """Paths of the blocks below one builder of an upper tier."""

    def read(nodes: pa.Table, above: pa.Table) -> pa.Table:
        rows, high = nodes.to_pylist(), above.to_pylist()[0]
        siblings = Siblings(tier, levels, high["block"], high["leaves"], rows)
        below = range(high["block"] * RUN ** levels, min((high["block"] + 1) * RUN ** levels, width(tier * levels, high["leaves"])))
        return pa.table({"tree": pa.repeat(above.column("tree")[0], len(below)), "block": pa.array(below, pa.int64()), "leaves": pa.repeat(pa.scalar(high["leaves"]), len(below)),
                         "path": [_joined(siblings.path(i), high["path"]) for i in below]})

    return read


def block_paths(tiers: list[DataFrame], above: DataFrame, levels: int = LEVELS) -> DataFrame:
    """For each block of leaves, the proof of its builder's root.

    ``above`` has ``tree, path``: how each tree's own top is proven. Tiers are read
    from the top down, and each builder's blocks get their path from that builder
    alone, so no node is read by more than one task.
    """
    sizes = tiers[0].groupBy("tree").agg(F.max("leaves").alias("leaves"))
    start = above.join(sizes, "tree").select("tree", F.lit(0).cast("long").alias("block"), "leaves", "path")
    paths = start.where(_topped(len(tiers) - 1, levels))
    for tier in range(len(tiers) - 1, 0, -1):
        # A builder's inputs are logged by the tier below, as the last node of each row that closes.
        inputs = tiers[tier - 1].where("closes").where(F.col("leaves") > RUN ** (levels * tier)).select("tree", F.floor(F.col("block") / RUN ** levels).alias("block"),
                                                        (F.col("start") + F.length("nodes") / DIGEST_BYTES - 1).cast("long").alias("start"), F.expr(f"substring(nodes, -{DIGEST_BYTES})").alias("nodes"))
        nodes = inputs.unionByName(tiers[tier].select("tree", "block", "start", "nodes"))
        paths = nodes.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(_upper_paths(tier, levels), PATHS)
        paths = paths.unionByName(start.where(_topped(tier - 1, levels)))
    return paths


def _prover(key: str, levels: int):
    """Proofs of all nodes of one block of a tree's leaves, and the roots that follow."""

    def read(table: pa.Table, block: pa.Table) -> pa.Table:
        rows, own = table.to_pylist(), block.to_pylist()[0]
        siblings = Siblings(0, levels, own["block"], own["leaves"], [own])
        proofs = [_joined(siblings.path(row["index"]), own["path"]) for row in rows]
        return pa.table({key: table.column(key), "node": _hex(table.column("digest")), "subroot": pa.repeat(pa.scalar(own["subroot"], pa.string()), len(rows)), "root": pa.repeat(pa.scalar(own["root"], pa.string()), len(rows)),
                         "proof": proofs, "folded_root": [fold((row["found"] or row["digest"]).hex(), proof) for row, proof in zip(rows, proofs)]})

    return read


def prove_leaves(leaves: DataFrame, key: str, tiers: list[DataFrame], above: DataFrame, space: Workspace, name: str, levels: int = LEVELS) -> DataFrame:
    """Proofs of numbered leaves; ``above`` has ``tree, path, subroot, root`` and tells how each tree's top is proven."""
    paths = space.save(block_paths(tiers, above.select("tree", "path"), levels), f"{name}-paths")
    blocks = tiers[0].join(paths.select("tree", "block", "path"), ["tree", "block"]).join(above.select("tree", "subroot", "root"), "tree")
    rows = leaves.select("tree", F.floor(F.col("index") / RUN ** levels).alias("block"), key, "index", "digest", "found")
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _prover(key, levels), f"{key} {dict(leaves.dtypes)[key]}, node string, subroot string, root string, proof string, folded_root string")


def prove_documents(docs: DataFrame, found_text: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check every document against it.

    Returns ``doc_id, leaf, subroot, root, proof, folded_root, verified``. The proof
    lists siblings from the leaf to the root: levels are parted by ``/``, and ``.``
    marks the place of the node that is proven. ``found_text`` gives the text as
    it is found now, where that may differ from the one in the manifest;
    ``folded_root`` is recomputed from it, and ``verified`` says whether it is the root.

    Takes ``doc_id, source, lang, n_chars, text``, any of them null; other columns
    are ignored. Rows with equal ``doc_id`` are ordered by their digest, and a null
    ``doc_id`` comes first. Documents without a language form a tree of their own,
    before all others. An empty table gives an empty result. Each builder hashes
    ``levels`` levels, so 8 ** levels nodes; the result doesn't depend on it.
    """
    space = Workspace(docs.sparkSession)
    unchanged = F.lit(None).cast("binary")
    found = unchanged if found_text is None else F.when(~found_text.eqNullSafe(F.col("text")), leaf_digest({"text": found_text}))
    leaves = space.save(docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                                    leaf_digest().alias("digest"), found.alias("found")), "leaves")
    leaves = space.save(number_leaves(leaves, ["doc_id", "digest"], space, "documents"), "numbered")
    tiers = append_log(leaves, space, "documents", levels)

    languages = space.save(tops(tiers, levels).select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest", unchanged.alias("found")), "subroots")
    languages = space.save(number_leaves(languages, ["language"], space, "languages"), "languages")
    upper = append_log(languages, space, "languages", levels)
    top = tops(upper, levels).select("tree", F.lit("").alias("path"), F.lit(None).cast("string").alias("subroot"), F.lower(F.hex("digest")).alias("root"))
    above = space.save(prove_leaves(languages, "language", upper, top, space, "languages", levels).select(
        F.col("language").alias("tree"), F.col("proof").alias("path"), F.col("node").alias("subroot"), "root"), "language-proofs")

    return prove_leaves(leaves, "doc_id", tiers, above, space, "documents", levels).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
