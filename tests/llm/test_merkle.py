"""Merkle manifest: equal to a plain recursive version, and changed rows are found."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starforge.llm.merkle import build_manifest, fold, proof_digest, row_digest, tampering_found

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def plain_tree(nodes):
    """The root over ``nodes`` and, per node, the siblings on its way up."""
    proofs, owners = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        upper, upper_owners = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for slot in range(len(run)):
                for leaf in owners[at + slot]:
                    proofs[leaf] += "".join(run[:slot] + run[slot + 1 :])
            upper.append(digest(*run))
            upper_owners.append(sum(owners[at : at + 3], []))
        nodes, owners = upper, upper_owners
    return nodes[0], proofs


def plain_manifest(rows):
    """(leaf, subroot, root, digest of the proof) per row, as a sorted list."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))):
        groups[row["source"]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf_of(row) for row in groups[name]]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf_of(row), subroot, root, digest(proof + upper))
        for name, (subroot, proofs), upper in zip(names, trees, above, strict=True)
        for row, proof in zip(groups[name], proofs, strict=True)
    )


@pytest.fixture(scope="module")
def odd_docs(make_docs):
    """Sources of many sizes, among them null, empty and non-Latin ones; null, empty, long and repeated rows."""
    rows = [(7 * n % 1000, f"text {n}\n", "en", "web") for n in range(100)]
    rows += [(1000 + n, "x" * n, None, f"source {n % 11}") for n in range(60)]
    rows += [(2000, None, None, None), (2001, "", "", ""), (2002, "é\n" * 50_000, "fr", "é"), (2003, "z", "en", "\U0001F600")]
    rows += [(2004, "same", "en", "web")] * 3 + [(None, "no id", "en", "web"), (2005, "one", "en", "￿")]
    return make_docs(rows)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_equals_plain_version(odd_docs, levels):
    found = build_manifest(odd_docs, COLUMNS, levels=levels)
    rows = found.select("leaf", "subroot", "root", proof_digest(F.col("path"))).collect()
    assert sorted(map(tuple, rows)) == plain_manifest([row.asDict() for row in odd_docs.collect()])


def test_every_path_leads_to_the_root_and_changed_rows_do_not(odd_docs):
    seen = row_digest([F.col(c) for c in COLUMNS[:-1]] + [F.concat("text", F.lit("!"))])
    found = build_manifest(odd_docs.withColumn("leaf", F.lit("clash")), COLUMNS, extra={"seen": seen}, levels=2)
    rows = found.select(fold(F.col("leaf"), F.col("path")).alias("own"), fold(F.col("seen"), F.col("path")).alias("other"), "root", "leaf", "seen").collect()
    assert all(row.own == row.root for row in rows)
    assert all((row.other == row.root) == (row.leaf == row.seen) for row in rows)
    assert sum(row.leaf == row.seen for row in rows) == 1  # the null text


def test_one_row_and_no_rows(make_docs):
    row = build_manifest(make_docs(["only"]), COLUMNS).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert build_manifest(make_docs([]), COLUMNS).count() == 0


def test_tampered_documents_are_found(spark, make_docs, scratch):
    make_docs([f"line\n{n}" if n % 3 else f"line {n}" for n in range(40)]).write.parquet(f"{scratch}/documents.parquet")
    rows = tampering_found(spark, scratch).collect()
    import zlib

    broken = {n for n in range(40) if n % 3 and zlib.crc32(str(n).encode()) % 2 == 0}
    assert {row.doc_id for row in rows if not row.verified} == broken
