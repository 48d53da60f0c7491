"""Reports built on validation and receipts, and the approximate reports, against the model."""

import math
import unicodedata
from collections import defaultdict
from datetime import timezone

import pytest
from pyspark.sql import types as T

from handin.plans import log_reports
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    d = small_dir if request.param == "small" else odd_dir
    return d, bf.Model(d)


def _rows(df, cols):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()),
                  key=repr)


def _accepted(m):
    return [u for u in m.uploads if m.validation(u)["accepted"]]


def test_team_name_clashes(spark, case):
    d, m = case
    groups = defaultdict(list)
    for t in m.teams.values():
        if t["team_name"] is None:
            continue
        normal = unicodedata.normalize("NFC", t["team_name"]).strip().casefold()
        if normal:
            groups[(t["contest_id"], normal)].append(t["team_id"])
    want = [(*k, len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2]
    cols = ["contest_id", "normal_name", "n_teams", "team_ids"]
    assert _rows(log_reports.team_name_clashes(spark, d), cols) == sorted(want, key=repr)


def test_approx_distinct_teams_within_bounds(spark, case):
    d, m = case
    exact = defaultdict(set)
    for u in m.uploads.values():
        month = u["submitted_at"].astimezone(timezone.utc).date().replace(day=1)
        exact[(u["contest_id"], month)].add(u["team_id"])
    got = {(r.contest_id, r.month): r.teams_estimate for r in log_reports.approx_distinct_teams(spark, d).collect()}
    assert set(got) == set(exact)
    for k, teams in exact.items():
        n = len(teams)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_delay_quantiles_within_rank_error(spark, case):
    d, m = case
    delays = defaultdict(list)
    for u in m.uploads.values():
        delays[u["contest_id"]].append((u["logged_at"] - u["submitted_at"]).total_seconds())
    got = {r.contest_id: r for r in log_reports.approx_delay_quantiles(spark, d).collect()}
    assert set(got) == set(delays)
    for c, xs in delays.items():
        xs.sort()
        n = len(xs)
        assert got[c].max_delay == xs[-1]
        for q, p in ((0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == p]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (c, q)
