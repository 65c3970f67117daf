"""The filter audit against applying every order of filters one by one, on documents made up for the tests."""

import re
from itertools import permutations

from tidepool.llm import filter_audit, queries

DOCUMENT = "doc_id long, text string, source string, part string, failed int, rank int"


def failing(text, earlier):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(found) < 50, "B": 100 * len(set(found)) < 65 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}.items() if fails}


def applied_one_by_one(rows, labels):
    """(part, order, step) -> kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley."""
    parts, earlier = {}, set()
    for doc_id, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        parts.setdefault(source or "", []).append((failing(text or "", earlier), labels.get(doc_id, (0, 0))))
        earlier.add(text or "")
    expected = {}
    for part, documents in parts.items():
        totals, steps = dict.fromkeys("ABCDE", 0), {}
        for order in map("".join, permutations("ABCDE")):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                totals[name] += len(gone)
                steps[order, step] = (len(left), len(gone), sum(name in d[0] for d in documents) - len(gone), sum(d[0] == {name} for d in documents),
                                      sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone))
        expected |= {(part, order, step): (*counts, totals[order[step - 1]]) for (order, step), counts in steps.items()}
    return expected


def audited(spark, folder, rows, labels):
    spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string").write.parquet(f"{folder}/labels.parquet")
    found = queries.audited_filters(spark, folder).collect()
    return {tuple(r)[:3]: tuple(r)[3:] for r in found}


def test_every_order_and_odd_rows(spark, scratch):
    varied = " ".join(f"w{k}x" for k in range(60))
    texts = [varied, varied, "ONE two", "", None, "a b # c", "same " * 80, varied + " X" * 40, varied.upper(), " \t\n", varied + " %", "é" * 10 + "A", " one", varied]
    rows = [(i, text, ("web", "books", None, "")[i % 4]) for i, text in enumerate(texts * 3)]
    rows += [(None, varied, "web"), (None, "no id", "web"), (100, "x" * 200_000, "long")]
    labels = [(i, i % 2, i % 3 - 1, "clash") for i in range(0, 40, 2)] + [(50, 1, 1, None), (None, 1, 1, None), (3, None, None, None)]
    assert audited(spark, scratch, rows, labels) == applied_one_by_one(rows, {r[0]: r[1:3] for r in labels if r[0] is not None})


def test_empty_table(spark, scratch):
    assert audited(spark, scratch, [], []) == {}


def test_path_counts_cover_all_orders():
    edges = filter_audit.path_counts(4)
    assert len(edges) == 4 * 2**3
    for k in range(4):
        assert sum(orders for _, bit, orders in edges if bit == 1 << k) == 24
    assert {orders for applied, _, orders in edges if applied == 0} == {6}
