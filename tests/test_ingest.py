"""Feed loading checked against a sequential file-by-file implementation of the same rules."""

import os

import pandas as pd
import pytest

from bruteforce import SPECS, haversine_m, load_sequentially, parse_time, violation
from velofleet.plans import catalog


def _feed(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}_feed.parquet"))


def _hist_keys(root, name):
    key = SPECS[name]["key"]
    return set(pd.read_parquet(os.path.join(root, f"{name}_history.parquet"), columns=[key])[key])


@pytest.fixture(scope="module", params=["sf", "odd"])
def root(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("name,job", [
    ("ride", catalog.ingest_rides), ("deployment", catalog.ingest_deployments),
    ("pickup", catalog.ingest_pickups)])
def test_loaded_rows_match_sequential_load(spark, root, name, job):
    key = SPECS[name]["key"]
    loaded, _, _, _ = load_sequentially(_feed(root, name), _hist_keys(root, name), name)
    expected = sorted((r[key], r["src_file"]) for r in loaded)
    got = job(spark, root).toPandas()
    assert sorted(zip(got[key], got["run_id"])) == expected
    # Values of the winning line, typed.
    by_key = {r[key]: r for r in loaded}
    for rec in got.head(300).to_dict("records"):
        src = by_key[rec[key]]
        t = SPECS[name]["times"][0]
        assert pd.Timestamp(rec[t]).value // 1000 == pd.Timestamp(parse_time(src[t])).value // 1000
        assert rec["vehicle_id"] == src["vehicle_id"]
    if name == "ride":
        for rec in got.head(300).to_dict("records"):
            src = by_key[rec[key]]
            coords = []
            for c in ("start_lat", "start_lng", "end_lat", "end_lng"):
                v = None if src[c] is None else float(src[c])
                coords.append(None if v == 0 else v)
                assert (rec[c] is None or pd.isna(rec[c])) == (coords[-1] is None)
            d = haversine_m(*coords)
            assert (d is None) == (rec["distance_meters"] is None or pd.isna(rec["distance_meters"]))
            if d is not None:
                assert abs(d - rec["distance_meters"]) <= 1e-6 * max(1.0, d)


def test_duplicate_log_matches_sequential_load(spark, root):
    expected = []
    for name in SPECS:
        _, logs, _, _ = load_sequentially(_feed(root, name), _hist_keys(root, name), name)
        expected += logs
    got = catalog.duplicate_log(spark, root).toPandas()
    assert list(got.columns) == ["id", "table_name", "run_id", "line_no"]
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)


def test_batch_verdicts_match_sequential_load(spark, root):
    expected = []
    for name in SPECS:
        _, _, verdicts, _ = load_sequentially(_feed(root, name), _hist_keys(root, name), name)
        expected += [(v[0], v[1]) + tuple(v[3:]) for v in verdicts]
    got = catalog.batch_verdicts(spark, root).toPandas()
    rows = [(r[0], r[1]) + tuple(r[3:]) for r in got.itertuples(index=False)]
    assert sorted(rows) == sorted(expected)


def test_feed_violations_name_first_rule(spark, root):
    expected = []
    for name, spec in SPECS.items():
        feed = _feed(root, name)
        feed = feed.where(pd.notna(feed), None)
        for r in feed.to_dict("records"):
            if r[spec["key"]] is None or r[spec["key"]] == spec["key"]:
                continue
            v = violation(r, spec)
            if v:
                expected.append((name, r["src_file"], r["line_no"], v[0], v[1]))
    got = catalog.feed_violations(spark, root).toPandas()
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)


def test_qr_registry_keeps_first_vehicle(spark, root):
    registry = pd.read_parquet(os.path.join(root, "qr_codes.parquet"))
    known = dict(zip(registry.qr_code, registry.vehicle_id))
    _, _, _, usable = load_sequentially(_feed(root, "pickup"), _hist_keys(root, "pickup"), "pickup")
    added = {}
    for r in usable:
        if r["qr_code"] not in known and r["qr_code"] not in added:
            added[r["qr_code"]] = (r["vehicle_id"], r["src_file"])
    expected = sorted([(q, v, None) for q, v in known.items()] +
                      [(q, v, s) for q, (v, s) in added.items()], key=repr)
    got = catalog.qr_registry(spark, root).toPandas()
    rows = [(q, v, None if s is None or pd.isna(s) else s) for q, v, s in got.itertuples(index=False)]
    assert sorted(rows, key=repr) == expected


def test_replay_logs_every_restaged_line(spark, root):
    loaded, _, _, _ = load_sequentially(_feed(root, "ride"), _hist_keys(root, "ride"), "ride")
    keys = _hist_keys(root, "ride") | {r["ride_id"] for r in loaded}
    replay_loaded, logs, _, _ = load_sequentially(_feed(root, "ride"), keys, "ride", run_suffix="#2")
    assert replay_loaded == []
    got = catalog.replay_ride_feed(spark, root).toPandas()
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(logs)


def test_quality_summary_adds_up(spark, root):
    summary = catalog.feed_quality_summary(spark, root).toPandas().set_index("feed")
    for name in SPECS:
        feed = _feed(root, name)
        row = summary.loc[name]
        assert row["lines"] == len(feed)
        assert row["files"] == feed.src_file.nunique()
        _, _, verdicts, usable = load_sequentially(feed, _hist_keys(root, name), name)
        loaded = sum(v[8] for v in verdicts)
        logged = sum(v[9] for v in verdicts)
        assert row["loaded_rows"] == loaded and row["logged_rows"] == logged
        assert row["repeated_in_file"] == len(usable) - loaded - logged
