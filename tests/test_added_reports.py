"""Reports added beyond the standing set, checked against plain Python over the same rows."""

from collections import Counter, defaultdict

import pytest

from cargoscope.operators.mutate import revision_audit
from cargoscope.plans.analytics import late_event_report, warehouse_stock_levels
from cargoscope.sources.tables import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark, data_dir):
    return read_tables(spark, f"{data_dir}/{request.param}", ["delivery_events", "warehouse_inventory", "client_accounts", "account_revisions"])


@pytest.mark.parametrize("ranges", [1, 7])
def test_late_events_match_arrival_order_scan(spark, src, ranges):
    rows = sorted({r["event_id"]: r for r in src["delivery_events"].collect()}.values(), key=lambda r: r["event_id"])
    groups = defaultdict(list)
    latest = None
    for r in rows:
        if latest is not None and r["occurred_at"] < latest:
            groups[(r["occurred_at"].date(), r["employee_id"])].append((latest - r["occurred_at"]).total_seconds() / 3600)
        latest = r["occurred_at"] if latest is None else max(latest, r["occurred_at"])
    got = {(r["day"], r["employee_id"]): r for r in late_event_report(src["delivery_events"], ranges).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        assert got[key]["late_events"] == len(delays)
        assert got[key]["max_delay_hours"] == pytest.approx(max(delays))
        assert got[key]["avg_delay_hours"] == pytest.approx(sum(delays) / len(delays))


def test_stock_levels_match_daily_replay(spark, src):
    moves = defaultdict(lambda: [0, 0])
    for r in src["warehouse_inventory"].collect():
        if r["removed_at"] is not None and r["removed_at"] < r["stored_at"]:
            continue
        moves[(r["warehouse_id"], r["stored_at"].date())][0] += 1
        if r["removed_at"] is not None:
            moves[(r["warehouse_id"], r["removed_at"].date())][1] += 1
    expected, on_hand = {}, Counter()
    for (w, day) in sorted(moves):
        received, removed = moves[(w, day)]
        on_hand[w] += received - removed
        expected[(w, day)] = (received, removed, on_hand[w])
    got = {(r["warehouse_id"], r["day"]): (r["received"], r["removed"], r["on_hand"]) for r in warehouse_stock_levels(src["warehouse_inventory"]).collect()}
    assert got == expected


def test_revision_audit_matches_sequential_fold(spark, src):
    stored = {}
    for a in src["client_accounts"].collect():
        stored[a["client_id"]] = max(stored.get(a["client_id"], a["version"]), a["version"])
    revisions = sorted(src["account_revisions"].collect(), key=lambda r: (r["client_id"], r["changed_at"], r["revision_id"]))
    expected = defaultdict(Counter)
    for r in revisions:
        tally = expected[r["source"]]
        tally["revisions"] += 1
        v = stored.get(r["client_id"])
        if v is None:
            tally["unknown_client"] += 1
        elif r["expected_version"] == v:
            stored[r["client_id"]] = v + 1
            tally["applied"] += 1
        elif r["expected_version"] is None:
            tally["missing_version"] += 1
        else:
            tally["stale" if r["expected_version"] < v else "ahead"] += 1
    got = {r["source"]: r.asDict() for r in revision_audit(src["client_accounts"], src["account_revisions"]).collect()}
    assert set(got) == set(expected)
    for source, tally in expected.items():
        for column in ["revisions", "applied", "stale", "ahead", "missing_version", "unknown_client"]:
            assert got[source][column] == tally[column], (source, column)
