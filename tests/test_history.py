"""History views against brute-force recomputation from their own inputs (sf0.01)."""

import datetime as dt
import os
from collections import defaultdict

from moodlens.plans import jobs


def test_tone_change_uses_only_the_previous_calendar_day(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    daily = {(r.day, r.scope, r.label): r.avg_tone for r in jobs.daily_company_tone(spark, base).collect()}
    for r in jobs.company_tone_change(spark, base).collect():
        prev = daily.get((r.day - dt.timedelta(days=1), r.scope, r.label))
        if prev is None:
            assert r.prev_avg_tone is None and r.change is None
        else:
            assert abs(r.prev_avg_tone - prev) < 1e-9 and abs(r.change - (r.avg_tone - prev)) < 1e-9


def test_components_match_union_find(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    weight = defaultdict(int)
    for r in jobs.comention_pairs(spark, base).collect():
        weight[(r.label_a, r.label_b)] += r.n_rows
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for (a, b), n in weight.items():
        if n >= 5:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.label: (r.component, r.size) for r in jobs.comention_components(spark, base).collect()}
    assert got == want
