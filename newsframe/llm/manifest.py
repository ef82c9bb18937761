"""A Merkle tree over a dataset: one digest for all of it, and a proof for each of its rows.

Every row is a leaf. Leaves stand in order under a subroot per group, and the subroots
under one root. Whoever holds the root can tell with a row's proof whether a copy of the row
is the original.

The tree is built in blocks of neighbouring leaves. Each block is first reduced to one
node; these outer nodes form a much smaller tree, which is built alike. Then the leaves of
each block meet the outer nodes on their way to the root in one task, which derives the proofs
and recomputes the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.operators.ranking import global_row_number
from newsframe.session import materialize

#: A block has two to this power leaves.
LEVELS = 10
#: Groups whose place in the tree is sent to every task; that of more groups is joined as Spark sees fit.
BROADCAST_GROUPS = 50_000

PATH = "tree bigint, position bigint, top string, befores array<string>, afters array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def encoded(*columns: str | Column) -> Column:
    """Columns as one text that no other values give: ``-`` for NULL, else the length in bytes, ``:`` and the value."""
    text = lambda c: (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in columns])


def leaf_digest(*columns: str | Column) -> Column:
    return F.sha2(encoded(*columns), 256)


def merkle_manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", seen_col: str | None = None, with_proofs: bool = False, levels: int = LEVELS) -> DataFrame:
    """Every row's place under one root, with the digest of its proof.

    ``leaves`` holds ids, groups and leaf digests; a group's leaves stand by id (NULL
    first), repeated ids by digest. Groups stand by name (NULL first, which is a group of
    its own). Returns id, group and leaf with ``subroot``, ``root``, ``proof_digest`` (of the
    siblings on the way up) and ``folded_root``: the root that the siblings give with the
    digest in ``seen_col``, which a copy of the row was found to have (NULL or no such
    column: with the leaf itself). ``with_proofs`` adds the siblings as ``befores`` and ``afters``, one
    text per level, empty where there is none. Blocks have two to the power of ``levels`` leaves.
    An empty table gives no rows.
    """
    kinds = [leaves.schema[c].dataType.simpleString() for c in (id_col, group_col)]
    seen = F.col(seen_col) if seen_col else F.lit(None).cast("string")
    rows = materialize(leaves.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(leaf_col).alias("leaf"), seen.alias("seen")))
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf"), F.col("seen")]
    rows = global_row_number(rows, order, "rank", "bigint").withColumn("key", encoded("group"))
    groups = rows.groupBy("key").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = materialize(global_row_number(groups, [F.col("first")], "tree", "bigint"))
    totals = groups.agg(F.count("*").alias("groups"), F.max("size").alias("size")).first()
    placed = groups if totals.groups > BROADCAST_GROUPS else F.broadcast(groups)
    rows = rows.join(placed, "key").select("tree", (F.col("rank") - F.col("first")).alias("position"), "size", "id", "group", "leaf", "seen")
    outer = _to_root(rows.select("tree", "position", "size", F.col("leaf").alias("digest")), totals.size or 0, totals.groups, levels)
    proofs = ", befores array<string>, afters array<string>" if with_proofs else ""
    schema = f"id {kinds[0]}, group {kinds[1]}, leaf string, subroot string, root string, proof_digest string, folded_root string{proofs}"
    block = F.shiftright("position", levels).alias("block")
    found = rows.groupBy("tree", block).cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(lambda a, b: _finish(a, b, levels, with_proofs), schema)
    return found.withColumnsRenamed({"id": id_col, "group": group_col, "leaf": leaf_col})


def _to_root(nodes: DataFrame, size: int, groups: int, levels: int) -> DataFrame:
    """For every block of leaves, the siblings from its node up to the root, with ``subroot`` and ``top`` (the root)."""
    outer = materialize(_paths(_reduced(nodes, levels), -(-size >> levels), levels))
    subroots = outer.where("position = 0").select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("position"), F.lit(groups).cast("bigint").alias("size"), F.col("top").alias("digest"))
    above = _paths(subroots, groups, levels).select((F.col("position") + 1).alias("tree"), F.col("top").alias("root"), F.col("befores").alias("b"), F.col("afters").alias("a"))
    return materialize(outer.join(above, "tree").select("tree", "position", F.col("top").alias("subroot"), F.col("root").alias("top"), F.concat("befores", "b").alias("befores"), F.concat("afters", "a").alias("afters")))


def _paths(nodes: DataFrame, size: int, levels: int) -> DataFrame:
    """Siblings of every node on the way up, and the top of its tree; no tree has more than ``size`` nodes."""
    if size <= 1 << levels:
        return nodes.groupBy("tree").applyInPandas(lambda a: _with_siblings(a, None, levels), PATH)
    outer = _paths(_reduced(nodes, levels), -(-size >> levels), levels)
    block = F.shiftright("position", levels).alias("block")
    return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(lambda a, b: _with_siblings(a, b, levels), PATH)


def _reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per block, and how many its tree has of them."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] >> levels], "size": [-(-first["size"] >> levels)], "digest": [_levels(block["digest"], first["size"], levels)[-1][0]]})

    found = nodes.groupBy("tree", F.shiftright("position", levels).alias("block")).applyInPandas(reduce, "tree bigint, position bigint, size bigint, digest string")
    return materialize(found)


def _levels(digests: pd.Series, size: int, most: int) -> list[list[str]]:
    """Digests of a block and those of each level above, up to its node or, if its tree has no other block, the top."""
    levels = [list(digests)]
    for _ in range(min(most, (int(size) - 1).bit_length())):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node in each pair on its way up."""
    befores, afters = [], []
    for level in levels[:-1]:
        befores.append(level[place - 1] if place & 1 else "")
        afters.append("" if place & 1 else "".join(level[place + 1 : place + 2]))
        place >>= 1
    return befores, afters


def _with_siblings(block: pd.DataFrame, outer: pd.DataFrame | None, most: int) -> pd.DataFrame:
    block = block.sort_values("position")
    levels = _levels(block["digest"], block["size"].iloc[0], most)
    above = outer.iloc[0] if outer is not None else {"top": levels[-1][0], "befores": [], "afters": []}
    paths = [_siblings(levels, place) for place in range(len(block))]
    return pd.DataFrame({"tree": block["tree"], "position": block["position"], "top": above["top"], "befores": [b + list(above["befores"]) for b, _ in paths], "afters": [a + list(above["afters"]) for _, a in paths]})


def fold(node: str, befores: list[str], afters: list[str]) -> str:
    """The root that a leaf digest gives with the siblings of its proof."""
    for before, after in zip(befores, afters, strict=True):
        node = digest(before + node + after)
    return node


def _finish(block: pd.DataFrame, outer: pd.DataFrame, most: int, with_proofs: bool) -> pd.DataFrame:
    """Reduce a block of leaves, join the outer siblings to its own, and fold every leaf up to the root."""
    block = block.sort_values("position")
    levels = _levels(block["leaf"], block["size"].iloc[0], most)
    above = outer.iloc[0]
    beyond = list(above["befores"]), list(above["afters"])
    proofs, roots, paths = [], [], []
    for place, (leaf, seen) in enumerate(zip(block["leaf"], block["seen"], strict=True)):
        befores, afters = (own + rest for own, rest in zip(_siblings(levels, place), beyond, strict=True))
        proofs.append(digest("".join(b + a for b, a in zip(befores, afters, strict=True))))
        roots.append(fold(seen if isinstance(seen, str) else leaf, befores, afters))
        if with_proofs:
            paths.append((befores, afters))
    found = block[["id", "group", "leaf"]].assign(subroot=above["subroot"], root=above["top"], proof_digest=proofs, folded_root=roots)
    return found.assign(befores=[p[0] for p in paths], afters=[p[1] for p in paths]) if with_proofs else found
