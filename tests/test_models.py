"""Models fitted by distributed sums against direct fits of the same formulas. All results are made up for the tests."""

import random

import numpy as np
import pytest

from neurolap.operators import drivers, ratings

RECORDS = "email_a string, email_b string, races long, wins_a long, wins_b long"


def _direct_strengths(records):
    users = sorted({u for r in records for u in r[:2]})
    a, b = (np.array([users.index(r[k]) for r in records]) for k in (0, 1))
    won, lost = (np.array([r[k] for r in records], float) for k in (3, 4))
    s = np.zeros(len(users))
    for _ in range(200):
        chance = 1 / (1 + np.exp(s[b] - s[a]))
        gradient, curvature = -s, np.eye(len(users))
        pull, curve = won - (won + lost) * chance, (won + lost) * chance * (1 - chance)
        for k, (i, j) in enumerate(zip(a, b)):
            gradient[i] += pull[k]
            gradient[j] -= pull[k]
            curvature[[i, j], [i, j]] += curve[k]
            curvature[[i, j], [j, i]] -= curve[k]
        s = s + np.linalg.solve(curvature, gradient) / 2
    return dict(zip(users, 1 / (1 + np.exp(-s))))


@pytest.fixture(scope="module")
def records():
    rng = random.Random(5)
    busy = [("a_busy", f"p{k:02}", 9, rng.randint(0, 9), 3) for k in range(25)]
    chain = [(f"p{k:02}", f"p{k + 1:02}", 2, k % 2, 1) for k in range(24)]
    return [*busy, *chain, ("won_all", "x", 400, 400, 0), ("y", "z", 3, 0, 0), ("lone", "other", 1, 0, 1)]


@pytest.mark.parametrize("pairs_per_block", [1_000_000, 5])
def test_strengths_equal_direct_fit(spark, records, pairs_per_block):
    found = {r.email: r for r in ratings.skill_ratings(spark.createDataFrame(records, RECORDS), pairs_per_block=pairs_per_block).collect()}
    decided = [r for r in records if r[3] + r[4]]
    exact = _direct_strengths(decided)
    assert set(found) == set(exact)
    for user, chance in exact.items():
        assert found[user].win_chance == pytest.approx(chance, rel=1e-3)
        wins = sum(r[3] if r[0] == user else r[4] for r in decided if user in r[:2])
        losses = sum(r[4] if r[0] == user else r[3] for r in decided if user in r[:2])
        assert (found[user].wins, found[user].losses) == (wins, losses)


def test_swapped_results_mirror_strengths(spark, records):
    swapped = [(a, b, n, lost, won) for a, b, n, won, lost in records]
    one, two = ({r.email: r.win_chance for r in ratings.skill_ratings(spark.createDataFrame(x, RECORDS)).collect()} for x in (records, swapped))
    assert all(two[user] == pytest.approx(1 - chance, abs=1e-3) for user, chance in one.items())


def test_no_decided_race(spark):
    assert not ratings.skill_ratings(spark.createDataFrame([("a", "b", 2, 0, 0)], RECORDS)).collect()


def test_passes_leave_the_pairs_in_place(spark):
    pairs = ratings._Pairs(spark.createDataFrame([(1, 2, 1, 0)], "a long, b long, wins_a long, wins_b long"), 10)
    users = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0)], "user long, strength double, direction double")
    plan = pairs.sums(users)._jdf.queryExecution().executedPlan().toString()
    cogroup = plan[plan.index("FlatMapCoGroupsInPandas") :]
    assert "Exchange" not in cogroup[: cogroup.index("InMemoryTableScan")]


def _direct_odds(races):
    every = np.array([x for players in races for x in players])
    spread = every.std(axis=0)
    scale = np.where(spread > 1e-12, 1 / np.maximum(spread, 1e-12), 0)
    races = [(np.array(players) - every.mean(axis=0)) * scale for players in races]
    w = np.zeros(every.shape[1])
    for _ in range(200):
        gradient, curvature = -w, np.eye(len(w))
        for x in races:
            share = np.exp(x @ w) / np.exp(x @ w).sum()
            gradient = gradient + x[0] - share @ x
            curvature = curvature + (x.T * share) @ x - np.outer(share @ x, share @ x)
        w = w + np.linalg.solve(curvature, gradient)
    return np.exp(w)


def test_odds_equal_direct_fit(spark):
    rng = np.random.default_rng(2)
    kpis, results, used = [], [], []
    for race in range(60):
        players = rng.normal(50, 10, (rng.integers(1, 4), 5))
        players[:, 2] = 7.3  # a feature without spread
        winner = int(np.argmax(players[:, 1] + rng.normal(0, 9, len(players))))
        unsteady = len(players) if race % 10 else 0  # in every tenth race, the first player has no deviation
        for seat, x in enumerate(players.tolist()):
            kpis.append((f"r{race}", seat, *x[:3], None if seat == unsteady else x[3], x[4]))
            results.append((f"r{race}", seat, seat == winner and race != 5))
        kept = [x for seat, x in enumerate(players.tolist()) if seat != unsteady]
        if len(kept) > 1 and winner != unsteady and race != 5:
            used.append([players[winner].tolist(), *(x for x in kept if x != players[winner].tolist())])
    kpis = spark.createDataFrame(kpis, "session_id string, player int, " + ", ".join(f"{f} double" for f in drivers.FEATURES))
    found = drivers.win_drivers(kpis, spark.createDataFrame(results, "session_id string, player int, is_winner boolean")).collect()
    assert [r.feature for r in found] == list(drivers.FEATURES) and {r.races for r in found} == {len(used)}
    assert [r.odds_ratio for r in found] == pytest.approx(_direct_odds(used).tolist(), rel=1e-3)
    none = drivers.win_drivers(kpis.limit(0), spark.createDataFrame([], "session_id string, player int, is_winner boolean")).collect()
    assert [(r.odds_ratio, r.races) for r in none] == [(1.0, 0)] * 5
