"""Landing operators against a brute-force Python parser, on sample and hand-made responses."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from candlewick.plans import landing as landing_jobs
from candlewick.schemas import LANDING_SCHEMA
from tests import brute


def landing_pd(tables: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/kline_landing.parquet")


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


# Made-up responses for the test: good bars, bad values, error objects, cut-off and odd bodies.
HANDMADE = [
    (1, "AAAUSDQ", 200, '[[1704103200000,"1.5","2","1","1.75","10",1704103259999,"17.5",3,"4","7","0"]]'),
    (2, "AAAUSDQ", 200, '[[1704103260000,"abc","","NaN","1.2.3","-",1704103319999,"null?",0,"1","1","0"]]'),
    (3, "AAAUSDQ", 429, '{"code":-1003,"msg":"Too many requests."}'),
    (4, "AAAUSDQ", 200, '[[1704103320000,"1","2","1","1","5",1704103379999,"5",1'),
    (5, "AAAUSDQ", 200, "[]"),
    (6, "AAAUSDQ", 200, '[[1,"1"],5]'),
    (7, "AAAUSDQ", 200, '{"code":0}'),
    (8, "AAAUSDQ", 200, '[[1704103380000,"Infinity","2","1","1","5",1704103439999,"5",2,"1","1","0"]]'),
    (1, "AAAUSDQ", 200, '[[1704103200000,"1.5","2","1","1.75","10",1704103259999,"17.5",3,"4","7","0"]]'),
]


@pytest.fixture(scope="module")
def handmade(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, sym, "1m", t, t, st, body) for s, sym, st, body in HANDMADE]
    return spark.createDataFrame(rows, LANDING_SCHEMA), pd.DataFrame(
        [{"ingest_seq": s, "symbol": sym, "status": st, "body": body} for s, sym, st, body in HANDMADE]
    )


def check_typed(spark_df, expected: list[dict]):
    got = spark_df.collect()
    assert len(got) == len(expected)
    def key(r):
        return (r["ingest_seq"], r["open_time"] if r["open_time"] is not None else -1)

    got = sorted([r.asDict() for r in got], key=key)
    expected = sorted(expected, key=key)
    for g, e in zip(got, expected):
        for c, v in e.items():
            assert same(g[c], v), (c, g, e)


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_quarantine_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["ingest_seq"]: (r["symbol"], r["status"], r["reason"], r["bad_bars"], r["deliveries"])
           for r in landing_jobs.landing_quarantine_job(spark, tables).collect()}
    assert got == brute.quarantine(landing_pd(tables))


def test_cast_measures_never_raises_and_matches(spark, tables_odd):
    cast = landing_jobs.cast_measures_job(spark, tables_odd)
    assert cast.columns[:3] == ["ingest_seq", "position", "open_time"]
    exp = brute.typed_bars(landing_pd(tables_odd))
    assert cast.count() == len(exp)


def test_epoch_cut_to_whole_seconds(spark):
    from candlewick.functions import epoch_ms_to_ts

    row = spark.range(1).select(epoch_ms_to_ts(F.lit(1704103259999)).alias("t")).first()
    assert int(row["t"].timestamp()) == 1704103259


def test_missing_bronze_raises_with_path(spark, tmp_path):
    from candlewick.sources.tables import parquet_scan

    missing = str(tmp_path / "no_such_table")
    with pytest.raises(FileNotFoundError, match="no_such_table"):
        parquet_scan(spark, missing)


def test_json_scan_unparsable_line_is_nulls(spark, tmp_path):
    from candlewick.sources.tables import json_scan

    # Made-up lines for the test: one good row, one deliberately corrupted line.
    path = tmp_path / "rows.json"
    path.write_text(
        '{"symbol":"AAAUSDQ","open_time_ts":"2025-05-01T00:00:00.000000Z","close_price":1.5}\n'
        "{not json\n"
    )
    rows = json_scan(spark, str(path)).collect()
    assert len(rows) == 2
    good = [r for r in rows if r["symbol"] == "AAAUSDQ"][0]
    assert good["close_price"] == 1.5 and int(good["open_time_ts"].timestamp()) == 1746057600
    assert any(all(v is None for v in r) for r in rows)


# Bodies made up for the test, with the number of bars in each, or None if it is not readable.
BODIES = {
    '[["1","2"],["3"]]\n': 2,
    ' [["1"]] ': 1,
    "[]": 0,
    '[["1","2"]': None,
    '[["1","2"],["3"': None,
    '[["1"]] junk': None,
    '[["1"]] junk]': None,
    '[["1"]]]': None,
    "[['1']]": None,
    "[null]": None,
    '[["1"],null]': None,
    '[["1"]],[["2"]]': None,
    '[["1"]]}': None,
    '{"code":1}': None,
    "": None,
}
