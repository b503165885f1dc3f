"""State tables: snapshots chain across runs, seeding, merging, pruning and the per-batch lookup."""

from helpers import LON, NYC, SEQUENCE, T0, multiset, txn, txns
from tripwire.operators import history, rules
from tripwire.schemas import SCORED_COLUMNS, STATE_COLUMNS, USER_STATE


def _rows(n=30):
    out = []
    for i in range(n):
        out.append(txn(f"t{i:03d}", 1 + i % 3, 10.0 + i * 150, T0 + i * 600_000, ((i * 7) % 80, (i * 13) % 170)))
    return out


def test_two_halves_seeded_equal_whole(spark):
    rows = _rows()
    whole = rules.score(history.with_previous(txns(spark, rows)))
    cut = T0 + 15 * 600_000
    first = txns(spark, [r for r in rows if r[4] < cut])
    second = txns(spark, [r for r in rows if r[4] >= cut])
    seed = history.state_snapshot(first)
    part1 = rules.score(history.with_previous(first))
    part2 = rules.score(history.with_previous(second, seed=seed))
    cols = SCORED_COLUMNS + ["recent_txn_count"]
    assert multiset(whole.select(*cols).collect()) == multiset(
        part1.select(*cols).unionByName(part2.select(*cols)).collect()
    )


def test_merge_law(spark):
    rows = _rows()
    cut = T0 + 15 * 600_000
    a = history.state_snapshot(txns(spark, [r for r in rows if r[4] < cut]))
    b = history.state_snapshot(txns(spark, [r for r in rows if r[4] >= cut]))
    both = history.state_snapshot(txns(spark, rows))
    assert multiset(history.merge_states(a, b).select(*STATE_COLUMNS).collect()) == multiset(
        both.select(*STATE_COLUMNS).collect()
    )
    empty = spark.createDataFrame([], USER_STATE)
    assert multiset(history.merge_states(a, empty).select(*STATE_COLUMNS).collect()) == multiset(a.collect())


def test_prune_idle(spark):
    state = spark.createDataFrame(
        [(1, 1.0, 1.0, 1000, 3), (2, 1.0, 1.0, None, 0), (3, 1.0, 1.0, 100_000, 1), (4, None, None, 200_000, 2)],
        USER_STATE,
    )
    kept = sorted(r["user_id"] for r in history.prune_idle(state, 100_500, 1000).collect())
    assert kept == [3, 4]


def test_against_snapshot_compares_with_saved_state_only(spark):
    batch = txns(spark, SEQUENCE[1:])
    seed = spark.createDataFrame([(1, NYC[0], NYC[1], T0, 1)], USER_STATE)
    got = rules.score(history.against_snapshot(batch, seed)).collect()
    assert all(r["fraud_reason"].startswith("IMPOSSIBLE_SPEED_(") for r in got)


def test_seed_with_null_position_starts_without_history(spark):
    seed = spark.createDataFrame([(1, None, None, None, 0)], USER_STATE)
    got = rules.score(history.with_previous(txns(spark, [txn("a", 1, 5.0, T0, LON)]), seed=seed)).first()
    assert got["fraud_reason"] == "VALID" and got["recent_txn_count"] == 1


def test_advance_state_keeps_idle_users(spark):
    old = spark.createDataFrame([(1, 0.0, 0.0, 5, 4), (2, 1.0, 1.0, 6, 2)], USER_STATE)
    batch = history.state_snapshot(txns(spark, [txn("a", 1, 5.0, T0, LON)]))
    got = {r["user_id"]: tuple(r) for r in history.advance_state(old, batch).collect()}
    assert got[2] == (2, 1.0, 1.0, 6, 2)
    assert got[1] == (1, LON[0], LON[1], T0, 5)
