"""Build Merkle trees of any size, with an inclusion proof per leaf, using a butterfly exchange.

Leaves are split into aligned blocks, each a complete subtree that fits in one row. In round ``r``,
blocks whose indices differ only in digit ``r`` (in base ``fanout``) exchange their current roots, and
each computes the common parent hash. After the last round, every block has the root and all sibling
hashes on its path to it, so no top-down pass is needed. Each exchange involves at most ``fanout`` rows,
regardless of tree size.

Digests are lowercase hex SHA-256, and a parent is the digest of its children's concatenated digests.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.columns import let
from gazeframe.operators.groups import measure

# A proof has one step per level, from the leaf up, holding the concatenated left and right sibling digests.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree dimensions. Every ``fanout`` consecutive nodes share a parent; the last parent may have as few as one child.

    A block spans ``block_levels`` levels, which bounds task memory without affecting the digests.
    """

    fanout: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2 and blocks of at least one level"
            )

    @property
    def block_leaves(self) -> int:
        return self.fanout**self.block_levels


def compute_digest(*parts: Column) -> Column:
    """Hash the concatenation of the given strings or string arrays, skipping NULLs."""
    return F.sha2(F.concat_ws("", *parts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Return NULL if either is NULL."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def is_well_formed_proof(proof: Column, shape: TreeShape) -> Column:
    """Check that each side of every proof step consists only of digests, at most ``fanout - 1`` of them.

    Allowing arbitrary text would let a row pose as an internal node, forging a proof for any digest it contains.
    """
    siblings_pattern = rf"\A(?:[0-9a-f]{{64}}){{0,{shape.fanout - 1}}}\z"
    return F.forall(
        proof,
        lambda step: step["before"].rlike(siblings_pattern)
        & step["after"].rlike(siblings_pattern),
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))


def _step(siblings: list[Column], child_index: Column) -> Column:
    """Build the proof step for the node at ``child_index`` in ``siblings``. Trailing siblings may be NULL."""
    before = F.concat_ws(
        "", *(F.when(child_index > i, node) for i, node in enumerate(siblings))
    )
    after = F.concat_ws(
        "", *(F.when(child_index < i, node) for i, node in enumerate(siblings))
    )
    return F.struct(before.alias("before"), after.alias("after"))


def _child_nodes(level: Column, parent_index: Column, shape: TreeShape) -> list[Column]:
    return [
        F.get(level, (parent_index * shape.fanout + i).cast("int"))
        for i in range(shape.fanout)
    ]


def _build_subtree_levels(shape: TreeShape) -> Column:
    """Build a block's subtree levels bottom-up. A single-block tree stops at the first level with one node."""

    def add_level(levels: Column, _: Column) -> Column:
        top_level = F.element_at(levels, -1)
        parent_indices = F.sequence(
            F.lit(0), _int_div(F.size(top_level) - 1, shape.fanout)
        )
        parents = F.transform(
            parent_indices,
            lambda parent_index: compute_digest(
                *_child_nodes(top_level, parent_index, shape)
            ),
        )
        return F.when(
            (F.col("block") == 0) & (F.size(top_level) == 1), levels
        ).otherwise(F.array_append(levels, parents))

    leaves = F.array(F.col("members.leaf")).cast("array<array<string>>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shape.block_levels)), leaves, add_level
    )


def _group_into_blocks(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with its leaf rows sorted by position in ``members``."""
    member = F.struct("position", *leaves.drop("tree", "position").columns)
    block = _int_div(F.col("position"), shape.block_leaves).alias("block")
    return leaves.groupBy("tree", block).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def _run_exchange_round(blocks: DataFrame, stride: int, shape: TreeShape) -> DataFrame:
    """Run one exchange round among blocks ``stride`` apart. Trees already reduced to one node are unchanged.

    Groups at the right edge of a tree may be incomplete. They are padded with placeholder rows that have a
    NULL proof but carry the parent hash, so every block has all its exchange partners in later rounds.
    """
    child_index = _int_div(F.col("block"), stride) % shape.fanout
    groups = blocks.groupBy(
        "tree", (F.col("block") - child_index * stride).alias("first")
    ).agg(
        F.sort_array(F.collect_list(F.struct("block", "root", "proof"))).alias("seated")
    )
    members = [F.get("seated", i) for i in range(shape.fanout)]
    roots = [member["root"] for member in members]
    updated_members = [
        F.struct(
            (F.col("first") + i * stride).alias("block"),
            compute_digest(*roots).alias("root"),
            F.array_append(member["proof"], _step(roots, F.lit(i))).alias("proof"),
        )
        for i, member in enumerate(members)
    ]
    is_finished = (F.col("first") < stride) & (F.size("seated") == 1)
    return groups.select(
        "tree",
        F.inline(
            F.when(is_finished, F.col("seated")).otherwise(F.array(*updated_members))
        ),
    )


def build_block_proofs(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """For each ``tree`` and ``block``, return the tree's ``root`` and the ``proof`` from the block's root up to it.

    ``leaves`` must have a non-NULL ``tree`` key, a zero-based ``position`` within each tree, and the ``leaf`` digest.
    """
    block_roots = _group_into_blocks(
        leaves.select("tree", "position", "leaf"), shape
    ).select(
        "tree",
        "block",
        F.element_at(_build_subtree_levels(shape), -1)[0].alias("root"),
        F.array().cast(PROOF_SCHEMA).alias("proof"),
    )
    materialized_roots = measure(block_roots, last_block="coalesce(max(block), 0)")
    blocks, stride = materialized_roots.df, 1
    while stride <= materialized_roots.facts["last_block"]:
        blocks = _run_exchange_round(blocks, stride, shape)
        stride *= shape.fanout
    return blocks.filter("proof IS NOT NULL")


def build_leaf_proofs(
    leaves: DataFrame, blocks: DataFrame, shape: TreeShape
) -> DataFrame:
    """Join each leaf to its row in ``blocks``, and prepend the steps within the block to ``proof``.

    Proofs are expanded after the last shuffle, which moves only the leaves.
    """

    def attach_steps(levels: Column) -> Column:
        def build_steps(leaf_index: Column) -> Column:
            def build_step(level: Column, height: Column) -> Column:
                return let(
                    _int_div(leaf_index, F.pow(F.lit(shape.fanout), height)),
                    lambda node_index: _step(
                        _child_nodes(level, _int_div(node_index, shape.fanout), shape),
                        node_index % shape.fanout,
                    ),
                )

            return F.transform(F.slice(levels, 1, F.size(levels) - 1), build_step)

        return F.transform(
            "members",
            lambda member, i: F.struct(
                member.alias("member"), build_steps(i).alias("steps")
            ),
        )

    joined = _group_into_blocks(leaves, shape).join(blocks, ["tree", "block"])
    leaf_rows = joined.select(
        *blocks.drop("block").columns,
        F.inline(let(_build_subtree_levels(shape), attach_steps)),
    )
    return leaf_rows.withColumn("proof", F.concat("steps", "proof")).select(
        "member.*", *blocks.drop("block").columns
    )
