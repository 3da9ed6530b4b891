"""Straightforward sequential versions of the loading rules, used to check the Spark jobs.

Files are processed one at a time in delivery order, exactly as the rules are stated.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd

TIME_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?( UTC|Z|([+-])(\d{2}):(\d{2}))?\Z",
    re.ASCII,
)
NUMBER_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")

SPECS = {
    "ride": dict(key="ride_id", columns=["ride_id", "vehicle_id", "time_ride_start", "time_ride_end",
                                          "start_lat", "start_lng", "end_lat", "end_lng", "gross_amount"],
                 times=["time_ride_start", "time_ride_end"],
                 numbers=["start_lat", "start_lng", "end_lat", "end_lng", "gross_amount"],
                 required=["vehicle_id", "time_ride_start", "time_ride_end"],
                 lengths={"ride_id": 20, "vehicle_id": 20}),
    "deployment": dict(key="task_id", columns=["task_id", "vehicle_id", "time_task_created", "time_task_resolved"],
                       times=["time_task_created", "time_task_resolved"], numbers=[],
                       required=["vehicle_id", "time_task_created", "time_task_resolved"],
                       lengths={"task_id": 20, "vehicle_id": 20}),
    "pickup": dict(key="task_id", columns=["task_id", "vehicle_id", "qr_code", "time_task_created", "time_task_resolved"],
                   times=["time_task_created", "time_task_resolved"], numbers=[],
                   required=["vehicle_id", "qr_code", "time_task_created", "time_task_resolved"],
                   lengths={"task_id": 20, "vehicle_id": 20, "qr_code": 6}),
}


def parse_time(s):
    if s is None:
        return None
    m = TIME_RE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "").ljust(6, "0")[:6]
    try:
        t = datetime(y, mo, d, h, mi, se, int(frac), tzinfo=timezone.utc)
    except ValueError:
        return None
    if m.group(10):
        off = timedelta(hours=int(m.group(11)), minutes=int(m.group(12)))
        t = t - off if m.group(10) == "+" else t + off
    return t


def violation(row, spec):
    for c in spec["columns"]:
        v = row[c]
        if c in spec["times"] and v is not None:
            if not TIME_RE.match(v):
                return ("time_format", c)
            if parse_time(v) is None:
                return ("time_overflow", c)
        if c in spec["numbers"] and v is not None and not NUMBER_RE.match(v):
            return ("number_format", c)
    for c in spec["required"]:
        if row[c] is None:
            return ("not_null", c)
    for c, n in spec["lengths"].items():
        if len(row[c]) != n:
            return ("length", c)
    return None


def load_sequentially(feed: pd.DataFrame, loaded_keys: set, name: str, run_suffix: str = ""):
    """Returns (loaded lines, log rows, verdicts, new registry codes in file order)."""
    spec = SPECS[name]
    key = spec["key"]
    feed = feed.where(pd.notna(feed), None)
    files = (feed.groupby("src_file")["delivered_at"].min().reset_index()
             .sort_values(["delivered_at", "src_file"]))
    keys = set(loaded_keys)
    loaded, logs, verdicts, usable_lines = [], [], [], []
    for src, delivered in files.itertuples(index=False):
        rows = feed[feed.src_file == src].sort_values("line_no").to_dict("records")
        headers = sum(1 for r in rows if r[key] == key)
        nulls = sum(1 for r in rows if r[key] is None)
        body = [r for r in rows if r[key] is not None and r[key] != key]
        invalid = sum(1 for r in body if violation(r, spec) is not None)
        n_loaded = n_logged = 0
        if invalid == 0:
            new_here = set()
            for r in body:
                usable_lines.append(r)
                if r[key] in keys:
                    logs.append((r[key], name, src + run_suffix, r["line_no"]))
                    n_logged += 1
                elif r[key] in new_here:
                    continue
                else:
                    new_here.add(r[key])
                    loaded.append(r)
                    n_loaded += 1
            keys |= new_here
        verdicts.append((name, src, delivered, len(rows), headers, nulls, invalid, invalid == 0,
                         n_loaded, n_logged))
    return loaded, logs, verdicts, usable_lines


def haversine_m(lat1, lng1, lat2, lng2, radius=6378168.0):
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (lat1, lng1, lat2, lng2)):
        return None
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lng2) - math.radians(lng1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(h, 1.0)))
