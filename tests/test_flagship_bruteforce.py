"""The flagship purchase rows against a plain-Python reading of the same export."""

import math
import os
import re

import pandas as pd

from flatfold.plans import jobs

SAMPLE_DAY = "20260126"
INT_TEXT = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")


def as_int(text):
    m = INT_TEXT.fullmatch(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def kind_of(s, i, d):
    if s is not None:
        return "cast_int_value" if as_int(s) is not None else "string_value"
    if i is not None and not pd.isna(i):
        return "int_value"
    if d is not None and not math.isnan(d):
        return "double_value"
    return None


def none_if_na(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def brute_force(folder, event="in_app_purchase"):
    raw = pd.read_parquet(os.path.join(folder, "intraday_events.parquet"))
    rules = pd.read_parquet(os.path.join(folder, "flatten_rules.parquet"))
    deny = set(rules[rules.rule == "exclude_param"].name)
    extras = list(rules[(rules.rule == "extra_column") & (rules.event_name == event)].sort_values("rule_id").name)
    shard_names = set(raw[raw.shard_suffix == SAMPLE_DAY].event_name.dropna())
    best = {}
    if event in shard_names:
        day = raw[(raw.event_date == SAMPLE_DAY) & (raw.event_name == event)]
        for ts, bag in zip(day.event_timestamp, day.event_params):
            for e in bag if bag is not None else []:
                k, v = e["key"], e["value"]
                if k is None or k in deny:
                    continue
                s, i, d = v["string_value"], none_if_na(v["int_value"]), v["double_value"]
                order = (ts, s is None, s or "", i is None, i or 0, d is None, -1e308 if d is None else (math.inf if math.isnan(d) else d))
                if k not in best or order < best[k][0]:
                    best[k] = (order, (s, i, d))
    spec = {k: kind_of(*v) for k, (_, v) in best.items()}
    spec = {k: kind for k, kind in spec.items() if kind is not None}
    keys = sorted(spec)
    out = []
    rows = raw[raw.event_name == event]
    for r in rows.itertuples():
        bag = list(r.event_params) if r.event_params is not None else []
        vals = []
        for k in keys:
            hit = next((e["value"] for e in bag if e["key"] == k), None)
            kind = spec[k]
            if hit is None:
                vals.append(None)
            elif kind == "cast_int_value":
                vals.append(as_int(hit["string_value"]))
            elif kind == "string_value":
                vals.append(hit["string_value"])
            elif kind == "int_value":
                vals.append(none_if_na(hit["int_value"]))
            else:
                vals.append(hit["double_value"])
        extra_vals = [none_if_na(r.event_value_in_usd) if c == "event_value_in_usd" else None for c in extras]
        out.append((r.user_pseudo_id, r.event_timestamp, r.app_info["version"] if r.app_info is not None else None,
                    r.geo["country"] if r.geo is not None else None, r.platform, *vals, *extra_vals))
    return ["user_pseudo_id", "event_date", "event_timestamp", "version", "country", "platform", *keys, *extras], out


def normal(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_purchase_rows_match_brute_force(spark, small):
    columns, expected = brute_force(small)
    got = jobs.purchase_flat_rows(spark, small)
    assert got.columns == columns
    rows = [normal(tuple(r[c] for c in columns if c != "event_date")) for r in got.collect()]
    key = lambda t: tuple((v is None, str(v)) for v in t)
    assert sorted(rows, key=key) == sorted((normal(t) for t in expected), key=key)
