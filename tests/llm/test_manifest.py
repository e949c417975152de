import random

import pytest

from gazeframe.llm.manifest import (
    ManifestLayout,
    RootMismatchError,
    build_manifest,
    load_manifest,
    verify_excerpt,
)
from gazeframe.llm.merkle_tree import (
    PROOF_SCHEMA,
    TreeShape,
    build_block_proofs,
    build_leaf_proofs,
)
from gazeframe.sources.store import TableStore, IncompleteTableError
from tests.llm.plain_versions import (
    compute_root_from_proof,
    hash_leaf,
    build_reference_manifest,
    sha256,
    build_merkle_tree,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    collect_sorted,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import LARGE_DATA_CONF, make_df, settings


def collect_in_leaf_order(df):
    rows = sorted(
        df.collect(),
        key=lambda row: (
            row.source is not None,
            (row.source or "").encode(),
            row.position,
        ),
    )
    return [(*row[:6], [tuple(step) for step in row.proof], *row[7:]) for row in rows]


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 2)])
def test_merkle_trees_match_reference_across_sizes(spark, shape):
    trees = {n: [sha256(f"{n} {i}") for i in range(n)] for n in [*range(1, 32), 81, 82]}
    rows = [
        (n, i, leaf)
        for n, leaf_hashes in trees.items()
        for i, leaf in enumerate(leaf_hashes)
    ]
    leaves = make_df(spark, "tree int, position long, leaf string", *rows)
    leaf_proofs = build_leaf_proofs(leaves, build_block_proofs(leaves, shape), shape)
    actual = {
        (row.tree, row.position): (row.root, [tuple(step) for step in row.proof])
        for row in leaf_proofs.collect()
    }
    reference = {
        n: build_merkle_tree(leaf_hashes, shape.fanout)
        for n, leaf_hashes in trees.items()
    }
    assert actual == {(n, i): (reference[n][0], reference[n][1][i]) for n, i, _ in rows}
    assert_no_python_udfs(leaf_proofs)


def test_manifest_matches_reference_with_edge_cases_skew_and_many_sources(spark):
    rng = random.Random(30)
    texts = [*EDGE_CASE_TEXTS, "-", "x" * 2_000_000, *(f"text {i}" for i in range(150))]
    sources = [None, "", "Z", "a", "é", "￿", "😀", *(f"site{i}" for i in range(12))]
    columns = {
        "source": ["hot" if i % 2 else rng.choice(sources) for i in range(len(texts))],
        "doc_id": [rng.choice([None, 7, 7, rng.randrange(-50, 500)]) for _ in texts],
        "lang": [rng.choice([None, "", "en"]) for _ in texts],
        "n_chars": [rng.choice([None, -1, 12]) for _ in texts],
    }
    docs = with_colliding_columns(make_documents_df(spark, texts, **columns))
    docs = docs.union(docs.filter("length(text) < 7"))
    with settings(spark, LARGE_DATA_CONF):
        manifest = build_manifest(docs, ManifestLayout(shape=TreeShape(block_levels=2)))
        actual = collect_in_leaf_order(manifest.verify(docs.repartition(5)))
    assert actual == [
        (*row, manifest.root, True) for row in build_reference_manifest(docs.collect())
    ]


def test_only_modified_missing_and_added_rows_fail_verification(spark):
    docs = make_documents_df(
        spark, ["a\nb", "ab", None, "kept", "gone"], source=["s", "s", "s", "s", None]
    )
    # A deliberately corrupted copy.
    corrupted_docs = make_documents_df(
        spark,
        ["a b", "ab", "", "kept", "new"],
        doc_id=[0, 1, 2, 3, 5],
        source=["s", "t", "s", "s", "s"],
    )
    manifest = build_manifest(docs)
    assert collect_in_leaf_order(manifest.proofs()) == build_reference_manifest(
        docs.collect()
    )
    rows = collect_sorted(manifest.verify(corrupted_docs))
    assert [row.verified for row in rows] == [False, False, False, True, False, False]
    expected = [
        compute_root_from_proof(hash_leaf(doc), row.proof)
        for doc, row in zip(collect_sorted(corrupted_docs), rows[:4])
    ]
    assert [row.folded_root for row in rows] == [*expected, None, None]
    assert (rows[4].subroot, rows[5].source, rows[5].leaf) == (rows[4].leaf, "s", None)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    single_row_manifest = build_manifest(make_documents_df(spark, ["é"], lang=[None]))
    assert (
        single_row_manifest.root == sha256("1:0", "4:site", "-", "1:1", "2:é")
        and single_row_manifest.proofs().first().proof == []
    )
    empty_manifest = build_manifest(make_documents_df(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(make_documents_df(spark, [])).count() == 0
    )


def test_rejects_invalid_fanout():
    with pytest.raises(ValueError, match="fanout"):
        TreeShape(fanout=1)


def test_save_and_load_preserve_layout_and_proofs(spark, tmp_path):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, source=[None, "a", "a", "b", "a", None, "a"]
    )
    manifest = build_manifest(docs, ManifestLayout(shape=TreeShape(2, 1)))
    manifest.save(str(tmp_path))
    loaded = load_manifest(spark, str(tmp_path), manifest.root)
    assert (loaded.layout, loaded.root) == (manifest.layout, manifest.root)
    assert collect_in_leaf_order(loaded.verify(docs)) == [
        (*row, manifest.root, True)
        for row in build_reference_manifest(docs.collect(), 2)
    ]


def test_load_rejects_missing_corrupted_or_replaced_manifest(spark, tmp_path):
    manifest_dir = str(tmp_path)
    manifest = build_manifest(make_documents_df(spark, ["one", "two", "three"]))
    with pytest.raises(IncompleteTableError):
        load_manifest(spark, manifest_dir)
    manifest.save(manifest_dir)
    # Deliberately corrupt the saved leaves, then overwrite both the leaves and the root.
    TableStore(spark, manifest_dir).write(
        "leaves", manifest.entries.df.drop("position").filter("id != 1")
    )
    with pytest.raises(RootMismatchError):
        load_manifest(spark, manifest_dir)
    build_manifest(make_documents_df(spark, [])).save(manifest_dir)
    assert load_manifest(spark, manifest_dir).root is None
    with pytest.raises(RootMismatchError):
        load_manifest(spark, manifest_dir, manifest.root)


def test_verifies_excerpt_against_root_without_manifest(spark):
    def make_row(doc_id, text):
        return {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": f"site{doc_id % 2}",
            "n_chars": 1,
        }

    # Simulate a forged proof: a valid row contains an unlisted row's hash and is presented as its parent node.
    unlisted_row = make_row(99, "never published")
    rows = [
        make_row(i, text)
        for i, text in enumerate(
            [hash_leaf(unlisted_row), *EDGE_CASE_TEXTS, "x" * 2_000_000]
        )
    ]
    entries = sorted(build_reference_manifest(rows))
    root = entries[0][5]
    proofs = [entry[6] for entry in entries]
    forged_proof = [("1:05:site0-1:164:", ""), *proofs[0]]
    assert compute_root_from_proof(hash_leaf(unlisted_row), forged_proof) == root

    valid_rows = [
        row | {"proof": proof} for row, proof in zip(rows, proofs, strict=True)
    ]
    invalid_rows = [
        unlisted_row | {"proof": forged_proof},
        valid_rows[1] | {"text": ""},
    ]
    invalid_rows += [
        rows[2] | {"proof": proof}
        for proof in (None, [], [None], [(None, "")], proofs[3])
    ]
    excerpt = with_colliding_columns(
        spark.createDataFrame(
            valid_rows * 2 + invalid_rows, f"{DOCUMENT_SCHEMA}, proof {PROOF_SCHEMA}"
        )
    )
    result = verify_excerpt(excerpt, root)
    assert [row.verified for row in result.collect()] == [True] * 2 * len(
        valid_rows
    ) + [False] * len(invalid_rows)
    assert_columns_preserved(result)
    assert_no_python_udfs(result)
    assert verify_excerpt(excerpt.limit(0), root).count() == 0
