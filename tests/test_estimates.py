"""Estimate jobs checked against brute-force counts over the same hits (sf0.01)."""

import math
import os
from collections import defaultdict

from moodlens.plans import jobs


def test_quantiles_and_distinct_domains_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    hits = jobs._history_hits(spark, base).select("scope", "label", "tone", "domain").collect()
    tones, domains = defaultdict(list), defaultdict(set)
    for r in hits:
        tones[(r.scope, r.label)].append(r.tone)
        if r.domain is not None:
            domains[(r.scope, r.label)].add(r.domain)
    for r in jobs.approx_tone_quantiles(spark, base).collect():
        ts = sorted(tones[(r.scope, r.label)])
        assert r.n == len(ts)
        for q, v in ((0.5, r.q50), (0.9, r.q90)):
            target = math.ceil(q * len(ts))
            slack = max(1, 0.01 * len(ts))
            positions = [i + 1 for i, t in enumerate(ts) if t == v]
            assert positions and min(abs(p - target) for p in positions) <= slack
    for r in jobs.approx_domain_counts(spark, base).collect():
        exact = len(domains[(r.scope, r.label)])
        assert abs(r.n_domains_est - exact) <= max(2, 0.1 * exact)
