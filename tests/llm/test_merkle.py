import hashlib
from collections import Counter
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, when

from starcast.llm.digests import compute_proof_digests
from starcast.llm.jobs import dataset_manifest, verify_documents
from starcast.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    audit_rows,
    build_merkle_manifest,
    verify_rows,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_text, stored, table
from tests.support import with_task_retries, get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[parent][:offset]),
                    "".join(sibling_groups[parent][offset + 1 :]),
                )
            )
        nodes, positions = [sha256_hex(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=16):
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is None,
            row[0] or 0,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [reference_tree(list(map(plain_leaf, group)), arity) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for position, (row, proof) in enumerate(zip(group, proofs)):
            yield row[0], row[1], plain_leaf(row), position, subroot, root, (
                *proof,
                *subroot_proof,
            )


def entries(manifest_df):
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in manifest_df.collect()
    )


def edge_case_documents():
    sizes = {
        "hot": 700,
        None: 17,
        "": 1,
        "full": 256,
        "Z": 257,
        "￮": 9,
        "😀": 10,
        "nine": 81,
        "two": 2,
        "é": 16,
    }
    rows = [
        (i, source, "en", i, random_text(i, 3))
        for source, size in sizes.items()
        for i in range(-5, size - 5)
    ]
    rows += [
        (None if i % 2 else 3, "odd", None, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*rows, *[rows[0]] * 100, (None,) * 5]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(arity=3, block_levels=2)], ids=["wide", "deep"]
)
def test_manifest_matches_reference_with_edge_case_rows_and_skewed_source(
    spark, as_if_large, shape
):
    rows = edge_case_documents()
    docs_df = table(
        spark,
        [(*row, "mine", 1, 2) for row in rows],
        f"{DOCUMENTS_SCHEMA}, leaf string, `group` int, node int",
    )
    manifest_df = build_merkle_manifest(docs_df, shape=shape)
    assert entries(manifest_df) == Counter(reference_manifest(rows, shape.arity))
    assert "Join" not in get_physical_plan(
        manifest_df
    ) and "Python" not in get_physical_plan(manifest_df)


def test_single_leaf_is_the_root_with_task_retries(spark):
    row = (1, "a", "en", 0, "")
    docs_df = with_task_retries(
        table(spark, [(*row, "mine")], f"{DOCUMENTS_SCHEMA}, root string", partitions=1)
    )
    leaf = plain_leaf(row)
    assert list(
        map(tuple, build_merkle_manifest(docs_df, keep=["doc_id", "root"]).collect())
    ) == [(1, leaf, 0, leaf, leaf, [])]


def test_audit_verifies_exactly_the_unmodified_rows(spark):
    rows = [
        (i, "ab"[i % 2], "en", 5, None if i == 9 else f"Text{i}") for i in range(40)
    ]
    # Simulated corruption: a changed letter, a text set to null, and a null replaced by an empty string.
    corrupted_texts = {3: "text3", 4: None, 9: ""}
    docs_df = table(
        spark,
        [(*row, corrupted_texts.get(row[0], row[4])) for row in rows],
        f"{DOCUMENTS_SCHEMA}, arrived string",
    )
    actual = {
        row.doc_id: row
        for row in compute_proof_digests(
            audit_rows(docs_df, {"text": "arrived"})
        ).collect()
    }
    for doc_id, _, leaf, _, subroot, root, proof in reference_manifest(rows):
        node = plain_leaf(
            (*rows[doc_id][:4], corrupted_texts.get(doc_id, rows[doc_id][4]))
        )
        for left, right in proof:
            node = sha256_hex(left, node, right)
        assert tuple(actual[doc_id]) == (
            doc_id,
            leaf,
            subroot,
            root,
            sha256_hex(*map("".join, proof)),
            node,
            node == root,
        )
    assert {doc_id for doc_id, row in actual.items() if not row.verified} == set(
        corrupted_texts
    )


def test_saved_manifest_verifies_documents_and_rejects_forged_leaf(
    spark, data_dir, tmp_path
):
    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in stored(data_dir, "documents")
    ]
    dataset_manifest(spark, data_dir).write.parquet(
        manifest_path := str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(manifest_path)
    expected = list(reference_manifest(rows))
    assert entries(manifest_df) == Counter(expected)
    root = expected[0][5]
    assert dict(verify_documents(spark, data_dir, manifest_path, root).collect()) == {
        row[0]: True for row in rows
    }

    # Simulated tampering: alter a document and replace the original's leaf hash in the manifest to match.
    tampered_row = (*rows[0][:4], "altered")
    is_original = col("doc_id") == tampered_row[0]
    forged_df = manifest_df.withColumn(
        "leaf", when(is_original, plain_leaf(tampered_row)).otherwise(col("leaf"))
    )
    received_df = table(
        spark,
        [(*row, "mine") for row in (tampered_row, rows[1], rows[1])],
        f"{DOCUMENTS_SCHEMA}, verified string",
    )
    actual = Counter(map(tuple, verify_rows(received_df, forged_df, root).collect()))
    assert actual == {(*tampered_row, False): 1, (*rows[1], True): 2}


def test_empty_table(spark):
    manifest_df = build_merkle_manifest(table(spark, [], DOCUMENTS_SCHEMA))
    assert manifest_df.collect() == []
    assert (
        not verify_rows(table(spark, [(None,) * 5], DOCUMENTS_SCHEMA), manifest_df, "")
        .first()
        .verified
    )
