"""Brute-force Python versions of the landing operators, for comparison."""

from __future__ import annotations

import json
import math
import re

import pandas as pd

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FIELDS = [
    "open_time", "open_price", "high_price", "low_price", "close_price", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume", "ignore",
]
MEASURES = [1, 2, 3, 4, 5, 7, 8, 9, 10]


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def parse(status, body):
    """Bars as lists of text, or None if the response is not a readable array of arrays."""
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(b, list) for b in doc):
        return None
    return [[text_of(v) for v in b] for b in doc]


def to_double(t):
    if t is None:
        return None
    s = t.strip()
    if DECIMAL.match(s):
        return float(s)
    if s == "NaN":
        return float("nan")
    return None


def to_long(t):
    try:
        return int(t.strip())
    except (AttributeError, ValueError):
        return None


def distinct_landing(landing: pd.DataFrame) -> pd.DataFrame:
    return landing.drop_duplicates(subset=["ingest_seq"])


def typed_bars(landing: pd.DataFrame, distinct: bool = True) -> list[dict]:
    rows = []
    src = distinct_landing(landing) if distinct else landing
    for r in src.itertuples(index=False):
        bars = parse(r.status, r.body)
        for b in bars or []:
            b = b + [None] * (12 - len(b))
            row = {"symbol": r.symbol, "ingest_seq": r.ingest_seq, "open_time": to_long(b[0]),
                   "close_time": to_long(b[6]), "ignore": b[11]}
            for i in MEASURES:
                row[FIELDS[i]] = to_double(b[i])
            rows.append(row)
    return rows


def quarantine(landing: pd.DataFrame) -> dict[int, tuple]:
    out = {}
    deliveries = landing.groupby("ingest_seq").size().to_dict()
    for r in distinct_landing(landing).itertuples(index=False):
        bars = parse(r.status, r.body)
        reason, bad = None, 0
        if r.status != 200:
            reason = "http_status"
        elif bars is None:
            reason = "malformed"
        elif len(bars) == 0:
            reason = "empty"
        else:
            for b in bars:
                vals = [to_double(b[i]) if i < len(b) else None for i in MEASURES]
                if any(v is None or math.isnan(v) or math.isinf(v) for v in vals):
                    bad += 1
            if bad:
                reason = "bad_values"
        if reason:
            out[r.ingest_seq] = (r.symbol, r.status, reason, bad if reason == "bad_values" else 0,
                                 deliveries[r.ingest_seq])
    return out
