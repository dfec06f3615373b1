"""The dataset manifest against a plain tree, on made-up rows."""

import hashlib
import random
import zlib

from cartwheel.llm import merkle


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root and, for each node, the (left, right) siblings on its way up."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            run = at - at % 16
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        nodes = [h("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        own = [at // 16 for at in own]
    return nodes[0], paths


def leaf(row, text):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1], row[3], text)))


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        sources.setdefault(row[2], []).append(row)
    trees = [climb([leaf(r, r[4]) for r in own]) for own in sources.values()]
    root, above = climb([t[0] for t in trees])
    for own, (subroot, paths), up in zip(sources.values(), trees, above):
        for row, path in zip(own, paths):
            path, folded = path + up, leaf(row, row[4])
            proof = h("".join(a + b for a, b in path))
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4]:
                folded = leaf(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            for a, b in path:
                folded = h(a + folded + b)
            yield (row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root)


def written(spark, rows, folder):
    schema = "doc_id long, lang string, source string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, merkle.document_manifest(spark, str(folder)).collect()), key=repr)


def test_manifest_matches_a_plain_tree(spark, tmp_path):
    r = random.Random(4)
    source = lambda k: [None, "big", "big", "Ünder", f"host {k % 40}", "single" if k == 9 else "big"][k % 6]
    rows = [(k * 3, "en", source(k), r.randrange(99), r.choice(["Some Text", "no capitals", "", None, "É A"])) for k in range(900)]
    rows += [rows[5], (None, None, None, None, None), (None, None, "big", 1, "Nameless")]
    assert written(spark, rows, tmp_path) == sorted(expected(rows), key=repr)


def test_one_row_and_none(spark, tmp_path):
    row = (10, "en", "a", 1, "Text")
    assert written(spark, [row], tmp_path / "one") == list(expected([row]))
    assert written(spark, [], tmp_path / "none") == []


def test_version_copies_only_ancestors(spark):
    leaves = [("t", k, h(str(k)), h("new") if k == 300 else None) for k in range(5000)]
    got = {r.key: r for r in merkle.manifest(spark.createDataFrame(leaves, "tree string, key long, digest string, changed string")).collect()}
    assert [k for k in got if got[k].version is not None] == [300]
    # 5,000 leaves have 313, 20, 2 and 1 nodes above them.
    assert len(got[300].version) == 4
    changed = [x[2] for x in leaves]
    changed[300] = h("new")
    assert got[300].version[-1] == climb(changed)[0] != got[300].root == climb([x[2] for x in leaves])[0]
