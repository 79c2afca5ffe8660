"""Shared lines, fill-in-the-middle texts and the filter audit against plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tieout.llm import filter_audit, middle_filling, shared_lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, source string, n long, part string, n_lines string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Repeated lines and texts, odd white space, markers, capitals, symbols, null and empty texts, null and repeated ids."""
    rng = random.Random(7)
    notice = "Šablona: this notice stands at the end of many pages"
    out = [None, "", "\n", "  \n\t", "a", " a", "a ", "é ü　x  \n z", "has <P> a marker", "ends with <", "P> begins", "日本 " * 70_000]
    for i in range(60):
        words = [rng.choice(["Ka", "lo", "mé", "ŠU", "t.", "$", "日本"]) for _ in range(rng.choice([5, 90, 230]))]
        lines = [" ".join(words[:40]), " ".join(words[40:])]
        lines.insert(rng.randrange(3), rng.choice([notice, f"\t{notice.replace('This', 'THIS')}\r", notice.upper(), "short line", ""]))
        out.append("\n".join(lines))
    out += [out[20]] * 9 + [out[21]] * 2
    rows = [(i if i % 19 else None, t, ["a", None, "", "b", "a"][i % 5], 5, "mine", "mine") for i, t in enumerate(out)]
    return [*rows, rows[30], rows[30], (rows[30][0], rows[31][1], "b", 5, "mine", "mine")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_keep_only_the_last_document(documents, rows, empty):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    want = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = [tuple(r) for r in shared_lines.drop_shared_lines(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n for _, _, n, _ in want) > 20
    assert not shared_lines.drop_shared_lines(empty).count()


def expected_form(doc_id, text):
    """Form, sizes and output of one text, cut with a regular expression."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    name = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("window", [1 << 20, 7])
def test_middles_move_and_come_back(rows, monkeypatch, window):
    monkeypatch.setattr(middle_filling, "WINDOW", window)
    few = [r for r in rows if len(r[1] or "") < 10_000] if window < 100 else rows
    ids, texts = [r[0] for r in few] + list(range(1000, 1060)), [r[1] for r in few] + ["x y  z\n"] * 30 + ["<", "P>"] * 15
    got = middle_filling.rearrange(pa.array(texts), ids, 42, 50, 80)
    assert list(zip(*[list(c) if not isinstance(c, pa.Array) else c.to_pylist() for c in got], strict=True)) == [
        expected_form(i, t or "") for i, t in zip(ids, texts, strict=True)]
    assert {"plain", "psm", "spm"} == set(got[1])
    assert middle_filling.put_back(got[4], pa.array(got[1])).to_pylist() == [t or "" for t in texts]


def test_rearranged_tables(documents, rows, empty):
    done = middle_filling.restore_texts(middle_filling.fill_in_middle(documents))
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in done.collect()]
    assert sorted(got, key=str) == sorted([(i, *expected_form(i, t or "")) for i, t, *_ in rows], key=str)
    assert not done.where(F.col("text") != F.when(F.col("form") == "plain", F.col("output")).otherwise(F.col("text"))).count()
    assert not middle_filling.restore_texts(middle_filling.fill_in_middle(empty)).count()


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


@pytest.mark.parametrize("counters", [filter_audit.COUNTERS, 40_000, 8])
def test_filter_orders_match_a_run_of_each(spark, documents, rows, empty, counters):
    labels = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(0, 80, 2)] + [(4, 1, None), (None, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = []
    for doc_id, text, source, *_ in rows:
        flags = failed(text or "") | {"E": doc_id is not None and first[text or ""] < doc_id}
        fails.append((doc_id, source or "", {k for k, v in flags.items() if v}))
    assert {"A", "B", "C", "D", "E"} == set().union(*[f for *_, f in fails])
    want, removed_in_all = {}, {}
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                want[part, "".join(order), step] = [len(left), len(out), sum(name in f for _, f in gone),
                                                    sum(p == part and f == {name} for _, p, f in fails),
                                                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(out)
                gone += out
    filters = filter_audit.text_filters(F.coalesce("text", F.lit("")))
    counts = filter_audit.failure_counts(documents, table, "source", filters, counters)
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_interactions(counts, "ABCDE").collect()}
    assert got == {k: [*v, removed_in_all[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    if counters == 8:
        none = filter_audit.failure_counts(empty, table, "source", filters, counters)
        assert not filter_audit.filter_interactions(none, "ABCDE").count()
