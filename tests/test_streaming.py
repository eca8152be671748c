"""Streaming jobs: final results against the batch jobs and against plain-Python arrival replays."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from linkloom.plans import documents, streams
from tests import brute
from tests.conftest import data_dir

U = dt.timezone.utc


def _utc(x):
    return x.replace(tzinfo=U) if x.tzinfo is None else x.astimezone(U)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_running_totals_equal_batch_totals(spark, dataset):
    d = data_dir(dataset)
    for stream_job, batch_job in [(streams.streaming_pageview_totals, documents.pageview_totals),
                                  (streams.streaming_edit_counts, documents.edit_counts)]:
        first = sorted(map(tuple, stream_job(spark, d).collect()))
        again = sorted(map(tuple, stream_job(spark, d).collect()))
        assert first == again == sorted(map(tuple, batch_job(spark, d).collect()))


def _replay(rows, arrival, event, lateness):
    by = defaultdict(list)
    for r in rows:
        by[r[arrival]].append(r)
    latest = None
    for key in sorted(by):
        group = by[key]
        for r in group:
            if latest is None or r[event] >= latest - lateness:
                yield r
        top = max(r[event] for r in group)
        latest = top if latest is None else max(latest, top)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_watermarked_hourly_views(spark, dataset):
    d = data_dir(dataset)
    want = defaultdict(int)
    for r in _replay(brute.rows(d, "view_log"), "loaded_at", "file_hour", dt.timedelta(hours=24)):
        f = r["line"].split(" ")
        if len(f) >= 3 and f[1] != "" and re.fullmatch(r"[0-9]+", f[2]):
            want[(f[1], _utc(r["file_hour"]))] += int(f[2])
    got = {(r["title"], _utc(r["hour"])): r["views"]
           for r in streams.streaming_hourly_views_watermarked(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_watermarked_edits_per_hour(spark, dataset):
    d = data_dir(dataset)
    kept = defaultdict(set)
    for r in _replay(brute.rows(d, "revisions"), "seen_at", "rev_ts", dt.timedelta(hours=1)):
        kept[(_utc(r["rev_ts"]).replace(minute=0, second=0, microsecond=0), r["ns"])].add(r["rev_id"])
    got = {(_utc(r["hour"]), r["ns"]): r["edits"]
           for r in streams.streaming_edits_per_hour_watermarked(spark, d).collect()}
    assert got == {k: len(v) for k, v in kept.items()}


def test_file_layout_and_later_files(spark, tmp_path):
    """Arrivals out of order and cut across files give the same hours; a file that comes later is added."""
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/view_log.parquet").orderBy("loaded_at", "file_hour", "line").toPandas()
    table = tmp_path / "view_log.parquet"
    table.mkdir()
    cuts = [0, len(rows) // 3 + 1, len(rows) // 2, len(rows) - 50, len(rows)]
    parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])]

    def add(k):
        spark.createDataFrame(parts[k]).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        next((tmp_path / f"part{k}").glob("part-*.parquet")).rename(table / f"{9 - k}.parquet")

    for k in (2, 0, 1):
        add(k)
    streams.streaming_hourly_views_watermarked(spark, str(tmp_path))
    first = streams.streaming_pageview_totals(spark, str(tmp_path)).agg({"pageview": "sum"}).first()[0]
    add(3)
    whole = data_dir("sf0.01")
    got = streams.streaming_hourly_views_watermarked(spark, str(tmp_path))
    want = streams.streaming_hourly_views_watermarked(spark, whole)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    totals = streams.streaming_pageview_totals(spark, str(tmp_path))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, documents.pageview_totals(spark, whole).collect()))
    assert first < totals.agg({"pageview": "sum"}).first()[0]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_late_rows_are_reported(spark, dataset):
    rows = brute.rows(data_dir(dataset), "view_log")
    kept = Counter(_utc(r["file_hour"]) for r in _replay(rows, "loaded_at", "file_hour", dt.timedelta(hours=24)))
    want = Counter(_utc(r["file_hour"]) for r in rows) - kept
    got = streams.streaming_late_view_rows(spark, data_dir(dataset)).collect()
    assert {_utc(r["file_hour"]): r["late_rows"] for r in got} == dict(want) and want


def test_a_replaced_file_starts_the_totals_afresh(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/view_log.parquet")
    table = tmp_path / "view_log.parquet"
    for cut in ("views", "views", "fewer"):
        rows = lines if cut == "views" else lines.where("line LIKE 'ko %'")
        new = tmp_path / f"new-{cut}"
        if not new.exists():
            rows.coalesce(1).write.parquet(str(new))
            next(new.glob("part-*.parquet")).replace(table)
        got = streams.streaming_pageview_totals(spark, str(tmp_path)).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, documents.pageview_totals(spark, str(tmp_path)).collect()))
