"""Merkle manifest for a dataset: one root hash that commits to every row, and an inclusion proof per row.

Each group of rows, such as a source, has its own tree with leaves ordered by id. The group subroots, ordered
by group, form the leaves of a top-level tree. Given a trusted root, any single row or group can be verified
without the rest of the dataset. Rows are hashed map-side, so only digests are shuffled. Leaves are numbered
using range partitioning, so a very large group is spread across all tasks.

Publishers call ``build_manifest`` and ``Manifest.save``. Consumers verify a full dataset with ``load_manifest``
and ``Manifest.verify``; a subset of rows with their proofs needs only ``verify_excerpt``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazeframe.functions.quoting import identifier
from gazeframe.llm.merkle_tree import (
    TreeShape,
    build_block_proofs,
    compute_digest,
    compute_root_from_proof,
    is_well_formed_proof,
    build_leaf_proofs,
)
from gazeframe.operators.groups import MaterializedTable, measure, add_running_total
from gazeframe.operators.skew import skew_aware_join, materialize_lookup
from gazeframe.operators.tables import append
from gazeframe.sources import files
from gazeframe.sources.scratch import materialize
from gazeframe.sources.store import TableStore, IncompleteTableError

_HEADER_FILE = "manifest.json"
_LEAVES_DIR = "leaves"


class RootMismatchError(ValueError):
    """Raised when a saved manifest's leaves do not hash to the expected root."""


@dataclass(frozen=True)
class ManifestLayout:
    """The columns hashed into each leaf, and the columns used to order and group the leaves."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"
    shape: TreeShape = TreeShape()

    def leaf(self) -> Column:
        """Return the row digest. Each field is encoded as ``-`` if NULL, else as ``<UTF-8 byte length>:<value>``.

        The length prefix ensures that different rows never have the same encoding.
        """
        values = (F.col(identifier(field)).cast("string") for field in self.fields)
        return compute_digest(
            *(
                F.coalesce(
                    F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
                )
                for value in values
            )
        )

    def entries(self, rows: DataFrame) -> DataFrame:
        """Return each row's ``id``, ``leaf`` and ``tree`` (its group, wrapped in a struct for null-safe joins)."""
        group = F.col(identifier(self.group_column))
        row_id = F.col(identifier(self.id_column))
        return rows.select(
            F.struct(group.alias("name")).alias("tree"),
            row_id.alias("id"),
            self.leaf().alias("leaf"),
        )


def _with_leaf_position(leaves: DataFrame, *order_by: str) -> DataFrame:
    """Add each leaf's zero-based ``position`` in its tree. ``leaves`` must be materialized."""
    numbered = add_running_total(leaves, ["tree"], order_by, "position", split=True)
    return numbered.withColumn("position", F.col("position") - 1)


def _with_join_key(entries: MaterializedTable) -> DataFrame:
    """Add a unique join ``key``: the id and the leaf's rank among rows with that id."""
    ranked = add_running_total(
        entries.df, ["id"], ["leaf"], "rank", split=entries.needs_splitting(["id"])
    )
    return ranked.withColumn("key", F.struct("id", "rank")).drop("rank")


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``root`` hash (None if it is empty) and the materialized tables used to build proofs.

    ``entries`` holds one digest per row and ``blocks`` one proof per block, far smaller than one proof per row.
    """

    layout: ManifestLayout
    root: str | None
    entries: MaterializedTable
    blocks: MaterializedTable

    def _report(self, entries: DataFrame, *extra_columns: Column) -> DataFrame:
        key_columns = F.col("id").alias(self.layout.id_column), F.col(
            "tree.name"
        ).alias(self.layout.group_column)
        return entries.select(
            *key_columns, "position", "leaf", "subroot", "root", "proof", *extra_columns
        )

    def save(self, folder: str) -> None:
        """Write the ``leaves`` table, then ``manifest.json`` with the root and layout. Proofs are derived from these."""
        store = TableStore(self.entries.df.sparkSession, folder)
        store.write(_LEAVES_DIR, self.entries.df.drop("position"))
        header = {
            "root": self.root,
            "n_rows": self.entries.n_rows,
            "layout": asdict(self.layout),
        }
        files.write_note(store.spark, store.path(_HEADER_FILE), header)

    def proofs(self) -> DataFrame:
        """Return each row's id, group, ``position`` in the group, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._report(
            build_leaf_proofs(
                self.entries.df, self.blocks.as_lookup(), self.layout.shape
            )
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        ``folded_root`` is the root recomputed from the copy's row and the original sibling hashes. It is NULL for
        rows missing from the copy. Rows found only in the copy are also returned, with just their id and group.
        Rows with the same id are matched in digest order, so changing one may cause the others to fail too.
        """
        received = _with_join_key(measure(self.layout.entries(rows)))
        received = received.select(
            "key", F.col("tree").alias("claimed_tree"), F.col("leaf").alias("received")
        )
        joined = materialize(_with_join_key(self.entries).join(received, "key", "full"))
        expected_rows = joined.filter("leaf IS NOT NULL").drop("key", "claimed_tree")
        unexpected_rows = joined.filter("leaf IS NULL").select(
            "key.id", F.col("claimed_tree").alias("tree")
        )
        with_proofs = append(
            [
                build_leaf_proofs(
                    expected_rows, self.blocks.as_lookup(), self.layout.shape
                ),
                unexpected_rows,
            ]
        )
        report = self._report(
            with_proofs,
            compute_root_from_proof(F.col("received"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        return report.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )


def build_manifest(
    rows: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row and build the Merkle trees. The result is independent of row order and partitioning.

    A single-row group uses its leaf as the subroot, and a single subroot is the root. NULL is distinct from
    the empty string in every field. NULL ids and groups sort first, and string groups sort bytewise. Texts
    are hashed in full, regardless of length. Rows with the same id are ordered by digest, and each duplicate
    row gets its own leaf. Columns outside the layout are ignored, regardless of their names. An empty table
    has no root and no proofs.
    """
    return _build_trees(materialize(layout.entries(rows)), layout)


def _build_trees(materialized_entries: DataFrame, layout: ManifestLayout) -> Manifest:
    shape = layout.shape
    entries = measure(_with_leaf_position(materialized_entries, "id", "leaf"))
    block_proofs = materialize(
        build_block_proofs(entries.df, shape).withColumnRenamed("root", "subroot")
    )

    groups = block_proofs.groupBy(F.col("tree").alias("id")).agg(
        F.max("subroot").alias("leaf"), F.count("*").alias("load")
    )
    groups = materialize(_with_leaf_position(groups.withColumn("tree", F.lit(0)), "id"))
    group_proofs = build_leaf_proofs(
        groups, measure(build_block_proofs(groups, shape)).as_lookup(), shape
    )
    group_proofs = materialize_lookup(
        group_proofs.select(
            F.col("id").alias("tree"), "load", "root", F.col("proof").alias("above")
        )
    )

    blocks = skew_aware_join(block_proofs, group_proofs, "tree", F.col("block"))
    blocks = measure(
        blocks.withColumn("proof", F.concat("proof", "above")).drop("above"),
        root="max(root)",
    )
    return Manifest(layout, blocks.facts["root"], entries, blocks)


def load_manifest(
    spark: SparkSession, folder: str, trusted_root: str | None = None
) -> Manifest:
    """Load a saved manifest and rebuild its trees from the leaf digests.

    Raises ``RootMismatchError`` if leaves were modified, added or removed. The saved root only detects accidental
    corruption, since an attacker could replace it too; pass a ``trusted_root`` obtained out of band.
    """
    store = TableStore(spark, folder)
    header = files.read_metadata(spark, store.path(_HEADER_FILE))
    if not header:
        raise IncompleteTableError(f"{folder} holds no finished manifest")
    saved_layout = header["layout"]
    expected_root = header["root"] if trusted_root is None else trusted_root
    layout = ManifestLayout(
        **saved_layout
        | {
            "fields": tuple(saved_layout["fields"]),
            "shape": TreeShape(**saved_layout["shape"]),
        }
    )
    # Materialize a private copy so the leaves cannot change after verification.
    manifest = _build_trees(materialize(store.read(_LEAVES_DIR)), layout)
    if manifest.root != expected_root:
        raise RootMismatchError(
            f"the leaves in {folder} lead to {manifest.root}, not to {expected_root}"
        )
    return manifest


def verify_excerpt(
    rows: DataFrame,
    root: str,
    layout: ManifestLayout = ManifestLayout(),
    proof_column: str = "proof",
) -> DataFrame:
    """Add ``verified``: whether each row and its inclusion proof hash to ``root``. Requires no shuffle.

    NULL or malformed proofs fail. Rows are hashed as in ``build_manifest``, and duplicates get the same result.
    Other columns pass through, but an existing ``verified`` is overwritten. Empty input gives an empty result.
    """
    proof = F.col(identifier(proof_column))
    is_valid = is_well_formed_proof(proof, layout.shape) & (
        compute_root_from_proof(layout.leaf(), proof) == root
    )
    return rows.withColumn("verified", F.coalesce(is_valid, F.lit(False)))
