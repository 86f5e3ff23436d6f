"""Manifest, filter audit and curve search against brute force."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from forgepulse.llm import curves, filter_audit, jobs, manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def up(level):
    return [digest("".join(level[i : i + 16])) for i in range(0, len(level), 16)]


def proof_of(level, at):
    """The root over some nodes, and the siblings that prove one of them."""
    found = []
    while len(level) > 1:
        run = at // 16 * 16
        found += [n for i, n in enumerate(level[run : run + 16], run) if i != at]
        level, at = up(level), at // 16
    return level[0], found


def leaf_of(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def check_manifest(rows, found):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        groups[row["source"]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf_of(r, r["text"]) for r in groups[s]] for s in order}
    subroots = [proof_of(leaves[s], 0)[0] for s in order]
    got = {r["doc_id"]: r for r in found}
    assert len(got) == len(found) == len(rows)
    for place, source in enumerate(order):
        root, above = proof_of(subroots, place)
        for i, row in enumerate(groups[source]):
            own = got[row["doc_id"]]
            siblings = proof_of(leaves[source], i)[1] + above
            assert (own["leaf"], own["subroot"], own["root"]) == (leaves[source][i], subroots[place], root)
            assert own["proof_sha256"] == digest("".join(siblings))
            changed = zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"] is not None and re.search("[A-Z]", row["text"])
            assert own["verified"] == (not changed) == (own["folded_root"] == root)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_manifest_of_all_documents(spark, data_root, scale):
    rows = jobs.documents(spark, f"{data_root}/{scale}").collect()
    check_manifest(rows, jobs.document_manifest(spark, f"{data_root}/{scale}").collect())


def test_manifest_of_groups_of_all_sizes(spark, tmp_path):
    # made-up documents: groups that fill a run or a subtree exactly, miss it by one or exceed it
    sizes = {None: 1, "": 16, "a": 17, "é": 256, "z": 257, **{f"s{i:02}": 1 for i in range(15)}}
    rows = [(n * 1000 + i, f"Text {i}" if i % 3 else None, s, "en", i) for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check_manifest(docs.collect(), jobs.document_manifest(spark, str(tmp_path)).collect())


def test_manifest_of_missing_and_repeated_ids(spark):
    rows = [("a", None, digest("x"), digest("x")), ("a", 1, digest("y"), digest("y")), ("a", 1, digest("y"), digest("z")), (None, 1, digest("y"), digest("y"))]
    proven = manifest.prove_rows(spark.createDataFrame(rows, "group string, id long, digest string, seen string"))
    assert sorted(r["verified"] for r in proven.collect()) == [False, True, True, True]
    assert manifest.prove_rows(spark.createDataFrame([], "group string, id long, digest string, seen string")).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_subtree_layout(levels):
    places = manifest.addresses(levels)
    assert [len(p) for p in places] == [16**d for d in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(sum(map(len, places))))
    if levels == 4:  # the upper half comes first, then one lower half after the other
        assert places[1].tolist() == list(range(1, 17)) and places[2][:2].tolist() == [17, 34] and places[3][16] == 35


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }


def check_audit(docs, labels, found):
    first, marks, parts = {}, {r["doc_id"]: r for r in labels}, defaultdict(list)
    for row in docs:
        text = row["text"] or ""
        first[text] = min(first.get(text, row["doc_id"]), row["doc_id"])
    for row in docs:
        failed = failures(row["text"] or "") | {"E": row["doc_id"] > first[row["text"] or ""]}
        mark = marks.get(row["doc_id"])
        parts[row["source"] or ""].append(({f for f in failed if failed[f]}, bool(mark and mark["quality"] == 1), bool(mark and mark["toxic"] == 1)))
    want = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            for step, own in enumerate(order):
                here = [(f, good, toxic) for f, good, toxic in rows if own in f and not f & set(order[:step])]
                shapley[own] += len(here)
                want[part, order, step + 1] = [
                    sum(not f & set(order[: step + 1]) for f, _, _ in rows), len(here), sum(own in f for f, _, _ in rows) - len(here),
                    sum(f == {own} for f, _, _ in rows), sum(g for _, g, _ in here), sum(t for _, _, t in here), own,
                ]
        for key in want:
            if key[0] == part:
                want[key][-1] = shapley[want[key][-1]]
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r["part"], r["filter_order"], r["step"]): [r[n] for n in names] for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_filter_audit_of_all_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    check_audit(jobs.documents(spark, folder).collect(), spark.read.parquet(f"{folder}/labels.parquet").collect(), jobs.filter_interactions(spark, folder).collect())


def test_filter_audit_of_odd_rows(spark):
    many = " ".join(f"word{i}" for i in range(60))  # made-up texts
    texts = [None, "", " \t\x0b ", many, many, many.upper(), many + " $", "a " * 90, "a\xa0b " * 70, many, "ÄÖÜ É"]
    docs = spark.createDataFrame([(i, t, "s" if i % 3 else None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (9, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    check_audit(docs.collect(), labels.collect(), filter_audit.audit_filters(docs, labels).collect())
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_only_possible_repeats_are_compared(spark):
    rows = spark.range(4000).selectExpr("id", "if(id < 3900, id, 0) as print")
    kept = {r["id"] for r in filter_audit.possible_repeats(rows, 16 * 4000).collect()}
    assert kept >= {0, *range(3900, 4000)} and len(kept) < 200


def true_neighbours(ids, vectors, queries, k):
    found = {}
    for q in np.flatnonzero(np.isin(ids, queries)):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        found[ids[q]] = [(ids[i], scores[i]) for i in order]
    return found


def checked_recall(rows, want, k):
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got.keys() == want.keys()
    for q, own in got.items():
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and len(own) == min(k, len(want[q])) and q not in dict(own)
    return np.mean([len(dict(got[q]).keys() & dict(want[q]).keys()) / len(want[q]) for q in want])


@pytest.mark.parametrize("lengths", ["equal", "different"])
def test_recall_along_curves(spark, lengths):
    random = np.random.default_rng(2)
    centres = random.standard_normal((40, 24))
    vectors = centres[random.integers(0, 40, 12_000)] + 0.4 * random.standard_normal((12_000, 24))
    if lengths == "equal":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(12_000)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "id long, vector array<double>")
    found = curves.nearest_along_curves(table, table.filter("id % 20 = 0"), k=10).collect()
    assert checked_recall(found, true_neighbours(ids, vectors, ids[::20], 10), 10) >= 0.9


def test_curve_search_of_odd_vectors(spark):
    rows = [(i, [1.0, float(i % 7)]) for i in range(60)] + [(i, [3.0, 4.0]) for i in range(60, 120)]
    odd = [(200, None), (201, [0.0, 0.0]), (202, [1.0, None]), (203, [float("nan"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    want = true_neighbours(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.arange(0, 120, 2), 5)
    found = curves.nearest_along_curves(table, table.filter("id % 2 = 0"), k=5).collect()
    assert checked_recall(found, want, 5) == 1
    assert curves.nearest_along_curves(table.limit(0), table).count() == 0
    few = curves.nearest_along_curves(table.filter("id < 3"), table, k=5).collect()
    assert len(few) == 6


def test_hilbert_order_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 2), (8, 1)):
        cells = np.stack(np.unravel_index(np.arange(1 << dimensions * bits), (1 << bits,) * dimensions), axis=1)
        places = curves.hilbert(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
