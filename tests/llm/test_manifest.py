"""The manifest against a tree built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from topicpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    """(root, siblings of each node on its way up), by the definition."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            paths[i] += "".join(x for j, x in enumerate(run) if j != k % 3)
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], paths


def expected(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*map(value, r[:5])))):
        leaves.setdefault(r[1], []).append((r[0], digest(*map(value, r[:5]))))
    names = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: fold([x for _, x in leaves[s]]) for s in names}
    root, above = fold([trees[s][0] for s in names])
    return sorted((str(i), x, trees[s][0], root, path + up)
                  for s, up in zip(names, above) for (i, x), path in zip(leaves[s], trees[s][1]))


def found(spark, rows, levels=manifest.LEVELS):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = manifest.build_manifest(docs, levels)
    return docs, result, sorted((str(r[0]), *r[1:]) for r in result.select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings()).collect())


def rows_of(sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7 % 1009, source, None if i % 5 == 0 else "it", i, f"riga {i}\nè" * (i % 4), "x", 1))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = rows_of({None: 1, "a": 2, "é": 3, "b": 28, "hot": 100, "": 9})
    assert found(spark, rows, levels)[2] == expected(rows)


def test_odd_rows(spark):
    """A missing doc_id, repeated rows and ids, null fields, a very long text; one row alone; no row."""
    rows = [(None, "a", None, None, None, "x", 1), (3, "a", "it", 1, "z", "x", 1), (3, "a", "it", 1, "z", "x", 1),
            (3, None, "it", 1, "other", None, None), (4, "a", "it", 1, "x" * 2_000_000, "x", 1)]
    docs, result, got = found(spark, rows)
    assert got == expected(rows)
    assert manifest.verify(docs, result).where("verified").count() == len(rows)
    assert found(spark, rows[1:2])[2] == expected(rows[1:2])
    assert found(spark, [])[2] == []


def test_changed_documents_are_not_verified(spark):
    docs, result, _ = found(spark, rows_of({"a": 40, "b": 1}))
    changed = docs.where("n_chars <> 6").withColumn("text", F.replace("text", F.lit("\n"), F.lit("")))
    got = manifest.verify(changed, result).join(docs.select("doc_id", "n_chars", "text"), "doc_id").collect()
    assert len(got) == 41
    for r in got:
        assert r["verified"] == ("\n" not in r["text"] and r["n_chars"] != 6)
        assert (r["folded_root"] is None) == (r["n_chars"] == 6)
