"""Report store and report folders: replacement by group and partition, idempotent repeats."""

import glob
import json
import os

from moodlens.plans import jobs
from moodlens.plans import reports as rp
from moodlens.plans.setup import load_setup
from moodlens.sources import sinks


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_upsert_replaces_groups_and_is_idempotent(spark, data_dir, scratch):
    s = load_setup(spark, os.path.join(data_dir, "sf0.001"))
    store = os.path.join(scratch, "store")
    sinks.upsert_reports(rp.rolling_reports(s, "2025-09-01", "2025-09-10"), store)
    batch = rp.rolling_reports(s, "2025-09-08", "2025-09-14")
    sinks.upsert_reports(batch, store)
    merged = sinks.upsert_reports(batch, store)
    want = rp.rolling_reports(s, "2025-09-01", "2025-09-14")
    assert _norm(merged.collect()) == _norm(want.select(*merged.columns).collect())


def test_write_reports_keeps_nulls_and_replaces_only_written_partitions(spark, data_dir, scratch):
    s = load_setup(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(scratch, "reports")
    first = rp.rolling_reports(s, "2025-09-03", "2025-09-04")
    sinks.write_reports(first, out)
    second = rp.rolling_reports(s, "2025-09-04", "2025-09-05")
    sinks.write_reports(second, out)
    sinks.write_reports(second, out)
    back = sinks.read_reports(spark, out)
    cols = [c for c in first.columns]
    days = sorted({r.as_of.date().isoformat() for r in back.collect()})
    assert days == ["2025-09-03", "2025-09-04", "2025-09-05"]
    assert back.count() == first.where("to_date(as_of) = '2025-09-03'").count() + second.count()
    assert _norm(back.where("to_date(as_of) >= '2025-09-04'").select(*cols).collect()) == _norm(second.collect())
    one = glob.glob(os.path.join(out, "kind=gauge", "tag=*", "*.json"))[0]
    with open(one, encoding="utf-8") as fh:
        record = json.loads(fh.readline())
    assert "status" in record and record["status"] is None


def test_write_lookup_replaces_contents(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    path = os.path.join(scratch, "lookup")
    a = jobs.refresh_outlets(spark, base, table="lookups_test.outlet_country", path=path).count()
    b = jobs.refresh_outlets(spark, base, table="lookups_test.outlet_country", path=path).count()
    assert a == b == jobs.primary_country(spark, base).count()


def test_runs_of_one_time_keep_each_others_reports(spark, data_dir, scratch):
    base, out = os.path.join(data_dir, "sf0.01"), os.path.join(scratch, "reports")
    jobs.gauge_run(spark, base, out_dir=out)
    for scope, direction in [("TR", "positive"), ("TR", "negative"), ("G20", "positive"), ("G20", "negative")] * 2:
        jobs.ranking_run(spark, base, as_of=jobs.DEFAULT_AS_OF, scope=scope, direction=direction, out_dir=out)
    rows = sinks.read_reports(spark, out).select("kind", "scope", "direction").collect()
    kinds = [r.kind for r in rows]
    assert kinds.count("gauge") == 2 and "digest" in kinds
    assert {(r.scope, r.direction) for r in rows if r.kind == "ranking"} == {(s, d) for s in ("TR", "G20") for d in ("positive", "negative")}


def test_unreadable_store_stops_the_merge(spark, scratch):
    import pytest

    from moodlens.streaming.store import read_store

    path = os.path.join(scratch, "store")
    assert read_store(spark, path, "a long") is None
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as file:
        file.write("not a table; damage made up for this test")
    with pytest.raises(Exception):
        read_store(spark, path, "a long").collect()
