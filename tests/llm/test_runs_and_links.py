"""Periodic runs, hard negatives and near-duplicate vectors against brute force on made-up rows."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay_spark.llm import hard_negatives, metric_join, periodic_runs, queries


def runs_of(words, min_length=6, min_repeats=4):
    """Every maximal stretch whose smallest period fits, by trying all periods."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(min_length, min_repeats * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = ["", None, " \n ", "a", "a " * 6, "a b " * 4, "a b " * 3, "x " + "a b c " * 5 + "a b d", "a\tb c\n" * 9]
    texts += [" ".join(rng.choice(list("ab"), rng.integers(1, 90))) for _ in range(150)]
    texts += [" ".join(np.tile(rng.choice(list("abc"), rng.integers(2, 40)), 12)[:300]) for _ in range(40)]
    texts += ["word " * 50_000, " ".join(map(str, range(60_000)))]
    docs = spark.createDataFrame([(i % 200, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {(r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in periodic_runs.collapse_runs(docs).collect()}
    want = set()
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = runs_of(words) if len(words) < 50_000 else [(0, 50_000, 1)] if i == len(texts) - 2 else []
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        want.add((i % 200, tuple(runs), " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert got == want
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    row = spark.createDataFrame([(1, "a " * 7 + "b c " * 8 + "d " * 8)], "doc_id long, text string")
    got = queries.run_digests(row).first()
    assert (got.n_runs, got.start, got.length, got.period, got.exponent_milli) == (3, 7, 16, 2, 8000)
    none = queries.run_digests(row.withColumn("text", F.lit(None))).first()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None) and none.runs_sha256 == none.collapsed_sha256


def mined(rows, count=5, floor_pct=80):
    """All pairs sorted for each anchor."""
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(int(a) * int(b) for a, b in itertools.zip_longest(vector, v, fillvalue=0)), i, lab == label) for i, lab, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:count]:
            fitting = [(i, -m) for m, i, same in scored if not same and floor_pct * -minus <= 100 * -m <= 100 * -minus][:count]
            out += [(anchor, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, block_rows", [(1, 16), (1, 10_000), (10**7, 64)])
def test_hard_negatives_equal_all_pairs(spark, scale, block_rows):
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), [float(x * scale) for x in rng.integers(-2, 6, 3)]) for i in range(200)]
    frame = spark.createDataFrame([*rows, rows[0], rows[7], (None, 1, [1.0]), (300, None, [1.0]), (310, 1, None)], "vec_id long, label int, components array<double>")
    got = hard_negatives.mine_hard_negatives(frame.withColumn("score", F.lit("x")), F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == mined(rows)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("options", [{}, {"rows_to_a_pivot": 20, "block_rows": 50}, {"rows_to_a_pivot": 60, "max_pivots": 3, "block_rows": 7}])
def test_linked_vectors_equal_all_pairs(spark, options):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = np.concatenate([rng.normal(size=(60, 8)), *(c + rng.normal(size=(25, 8)) * s for c, s in zip(centres, np.linspace(0.05, 0.5, 12))), np.tile(centres[:1], (40, 1))])
    rows = [(1000 - i, int(i % 7 == 0), [float(x) for x in v * 10.0 ** rng.integers(-3, 4)]) for i, v in enumerate(vectors)]
    odd = [(2001, None, [1.0] * 8), (2002, 0, None), (2003, 0, []), (2004, 0, [0.0] * 8), (2005, 0, [float("nan")] * 8), (2006, 0, [None, 1.0]), (2007, 9, [1e300, 1e300]), (2008, 9, [1.0, 1.0, 0.0])]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, cell int")
    unit = np.array([r[2] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = ids.copy()
    for _ in ids:
        component = np.array([component[row].min() for row in close])
    want = {int(i): (int(n), int(c)) for i, n, c in zip(ids, close.sum(axis=1) - 1, component)} | {i: (0, i) for i, *_ in odd} | {2007: (1, 2007), 2008: (1, 2007)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in metric_join.linked_vectors(frame, **options).collect()}
    assert got == want and len(set(component)) > 20
    assert metric_join.linked_vectors(frame.limit(0)).count() == 0
