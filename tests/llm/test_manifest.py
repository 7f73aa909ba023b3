"""Tests for manifests against an in-memory reference Merkle tree, and for audits of modified datasets."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table, add_conflicting_columns
from wardlink.llm.manifest import Manifest, MerkleTreeLayout
from wardlink.llm.midstates import Subtree, fold, compute_root_from_proof

ROW_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each node's proof: its left and right sibling hashes at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Return each row with its leaf hash, language subroot, root and Merkle proof."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [list(members) for _, members in groupby(rows, key=lambda row: row[2])]
    trees = [
        build_merkle_tree(list(map(leaf_of, members)), arity) for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(members, leaf_proofs)
    ]


def assert_all_proofs_valid(spark, rows: list[tuple], layout: MerkleTreeLayout) -> None:
    docs = add_conflicting_columns(
        table(spark, rows, ROW_SCHEMA),
        "tree",
        "key",
        "node",
        "position",
        "width",
        "rank",
        "given",
    )
    audit = Manifest.build(docs, layout).audit(docs).collect()
    actual = [(row.key, row.leaf, row.subroot, row.root, row.siblings) for row in audit]
    expected = build_reference_manifest(rows, layout.arity)
    expected = [
        (row[0], *digests, [left + right for left, right in proof])
        for row, *digests, proof in expected
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row.verified
        and compute_root_from_proof(row.leaf, row.slots, row.siblings) == row.root
        for row in audit
    )


@settings(max_examples=50, deadline=None, database=None)
@given(st.integers(1, 40), st.integers(2, 5), st.data())
def test_root_from_cached_midstates_matches_full_rebuild(node_count, arity, data):
    nodes = [digest(str(i)) for i in range(node_count)]
    index = data.draw(st.integers(0, node_count - 1))
    tree = Subtree(nodes, arity, MerkleTreeLayout(arity=arity).levels_over(node_count))
    path = tree.paths()[index]
    assert (
        fold(digest("other"), path)
        == build_merkle_tree(
            [*nodes[:index], digest("other"), *nodes[index + 1 :]], arity
        )[0]
    )
    assert fold(nodes[index], path) == tree.top == build_merkle_tree(nodes, arity)[0]


@pytest.mark.parametrize(
    "layout",
    [MerkleTreeLayout(block_nodes=4), MerkleTreeLayout(arity=3, block_nodes=10)],
)
def test_multi_tier_trees_match_reference(spark, no_broadcast, layout):
    sizes = {None: 2, "": 1, "de": 4, "en": 65, "fr": 5, "Ａ": 16, "\U00010000": 17}
    rows = [
        (i * 37 % 101 - 50, "web", lang, 3, "één")
        for lang, size in sizes.items()
        for i in range(size)
    ]
    assert_all_proofs_valid(spark, rows, layout)


def test_handles_edge_case_rows(spark, small_slices):
    rows = [(None,) * 5] * 2 + [
        (1, "", "en", 0, ""),
        (1, "-", "en", -1, "-"),
        (None, "a", "en", 1, "b"),
    ]
    rows += [(7, "web", "en", 4, "same")] * 40 + [
        (2**63 - 1, "web", "en", 2**63 - 1, "long " * 400_000)
    ]
    assert_all_proofs_valid(spark, rows, MerkleTreeLayout(block_nodes=8))


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (1, "web", "en", 1, "a")
    single_row_df = table(spark, [row], ROW_SCHEMA)
    empty_df = table(spark, [], ROW_SCHEMA)
    assert Manifest.build(single_row_df).root == leaf_of(row)
    empty_manifest = Manifest.build(empty_df)
    assert empty_manifest.root is None and empty_manifest.audit(empty_df).isEmpty()
    assert empty_manifest.audit(single_row_df).select(
        "status", "verified"
    ).collect() == [("added", False)]


def test_saved_manifest_detects_added_changed_and_missing_rows(spark, tmp_path):
    rows = [(i, "web", "ab"[i % 2], 1, "a") for i in range(6)] + [
        (None, "", "a", 1, t) for t in "xyz"
    ]
    Manifest.build(table(spark, rows, ROW_SCHEMA)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    changed_row = (1, "web", "a", 1, "b")
    modified_rows = [
        rows[0],
        rows[0],
        changed_row,
        *rows[3:8],
        (None, "", "a", 1, "w"),
        (9, "web", "a", 1, "a"),
    ]
    audit = manifest.audit(table(spark, modified_rows, ROW_SCHEMA)).collect()
    failed = sorted(
        ((row.status, row.key) for row in audit if not row.verified), key=repr
    )
    assert failed == [
        ("added", 0),
        ("added", 9),
        ("changed", 1),
        ("changed", None),
        ("missing", 2),
    ]
    assert len(audit) == 11

    expected = build_reference_manifest(rows)
    assert set(manifest.subroots().collect()) == {
        (row[2], subroot) for row, _, subroot, *_ in expected
    }
    (audit_row,) = (row for row in audit if row.key == 1)
    assert (
        audit_row.folded_root
        == compute_root_from_proof(
            leaf_of(changed_row), audit_row.slots, audit_row.siblings
        )
        != manifest.root
    )
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path / "absent"))
