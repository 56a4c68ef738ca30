"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.near_vectors import COUNTED, FIRST, Projections, near_duplicate_vectors, runs, sketches
from ledgerline.llm.nearest import TASK_TILES, grid, nearest


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    base = draw.standard_normal((400, 24)).astype(np.float32)
    # Copies at cosines on both sides of 0.9, exact copies, and a crowd around one vector.
    base[200:260] = base[:60] + 0.45 * draw.standard_normal((60, 24))
    base[260:270] = base[:10]
    base[300:] = base[5] + 0.2 * draw.standard_normal((100, 24))
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0]), (905, []), (None, [1.0] * 24)]
    return base, [(i, v.tolist()) for i, v in enumerate(base)] + odd


@pytest.fixture(scope="module")
def frame(spark, vectors):
    return spark.createDataFrame([(*r, "clash") for r in vectors[1]], "id long, vector array<float>, rank string")


def cosine(base):
    unit = base.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return unit @ unit.T


def test_nearest_is_exact(frame, vectors):
    found = nearest(frame.where("id % 25 = 0"), frame, 5).collect()
    scores = cosine(vectors[0])
    for q in range(0, 400, 25):
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        own = np.round(scores[q], 12)
        own[q] = -9
        assert [r.vec_id for r in rows] == np.lexsort((np.arange(400), -own))[:5].tolist()
        assert [r.score for r in rows] == pytest.approx(own[[r.vec_id for r in rows]].tolist(), abs=1e-9)
    assert {r.query_id for r in found} == set(range(0, 400, 25))


def test_grid_copies_little_and_bounds_each_piece():
    for queries, candidates, cores in ((1, 1, 4), (0, 0, 8), (3, 150, 6), (2_000_000, 100_000_000, 8000)):
        across, down = grid(queries, candidates, cores)
        assert across * down >= 2 * cores and across * down * TASK_TILES >= queries * candidates
        copied = queries * down + candidates * across
        assert copied <= queries * across * down + candidates


def test_fewer_candidates_than_asked(spark):
    three = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "id long, vector array<double>")
    assert nearest(three, three, 5).groupBy("query_id").count().where("count = 2").count() == 3
    assert nearest(three.where("id < 0"), three).count() == 0


def test_near_vectors_match_all_pairs(frame, vectors):
    rows = {r.id: r for r in near_duplicate_vectors(frame).collect() if r.id is not None}
    linked = cosine(vectors[0]) >= 0.9
    np.fill_diagonal(linked, False)
    assert [rows[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    reach = np.arange(400)
    for _ in range(400):
        reach = np.minimum(reach, np.where(linked, reach, 400).min(axis=1))
    assert [rows[i].component_id for i in range(400)] == reach.tolist()
    assert all(rows[i].n_links == 0 and rows[i].component_id == i and rows[i].kept for i in range(900, 906))


def test_empty_table(frame):
    assert near_duplicate_vectors(frame.where("id < 0")).count() == 0


def test_more_rows_need_more_sorts_but_miss_no_more():
    draw = np.random.default_rng(8)
    base, noise = draw.standard_normal((2, 4000, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise -= (noise * base).sum(axis=1, keepdims=True) * base
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    one, two = sketches(np.arange(4000), base), sketches(np.arange(4000), 0.9 * base + math.sqrt(1 - 0.81) * noise)
    sorts = []
    for rows in (10_000, 10_000_000, 1_000_000_000):
        plan = Projections.calibrated(rows, 0.9, 1e-3)
        sorts.append(plan.sorts)

        def passes(a, b, plan=plan):
            apart = np.abs(a["at"] - b["at"])
            hits = apart <= plan.near
            counted = (hits[:, :FIRST].sum(axis=1) >= plan.needed_first) & (hits.sum(axis=1) >= plan.needed)
            in_window = apart[:, np.arange(plan.sorts) % COUNTED] <= plan.window
            same = [~((a["signs"] ^ b["signs"]) & m).any(axis=1) for m in plan.masks()]
            return counted, (in_window & np.stack(same, axis=1)).any(axis=1)

        # Pairs right at the threshold are found; hardly any unrelated pair would fetch its vectors.
        counted, met = passes(one, two)
        assert (counted & met).mean() > 0.995
        assert passes(one, np.roll(two, 1))[0].mean() < 0.001
    assert sorts[0] < sorts[1] < sorts[2]


def test_runs_follow_keys_across_batches_and_stay_bounded():
    keys = [1] * 3 + [2] * 9 + [3] + [1] * 4
    batches = [pa.RecordBatch.from_pydict({"k": keys[a:b], "n": list(range(a, b))}) for a, b in ((0, 2), (2, 2), (2, 7), (7, 17))]
    found = [(key, part["n"].to_pylist()) for key, part in runs(iter(batches), 1, 4)]
    assert found == [((1,), [0, 1, 2]), ((2,), [3, 4, 5, 6]), ((2,), [7, 8, 9, 10]), ((2,), [11]), ((3,), [12]), ((1,), [13, 14, 15, 16])]


def test_repeated_query_and_candidate_rows_count_once(spark):
    rows = [(i, [1.0, i / 50]) for i in range(20)]
    frame = spark.createDataFrame(rows + rows[:12] + [(3, [9.0, 9.0])], "id long, vector array<double>")
    found = nearest(frame.where("id = 0"), frame, 5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, n, n) for n in range(1, 6)]


def test_one_id_on_two_vectors_links_each_by_its_own(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0]), (4, [0.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "id long, vector array<double>")).collect()
    assert sorted((r.id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (4, 2, 1)]
