"""Round trips, approximation bounds and model laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrends.plans import archive, counties, models, snapshots, states
from casetrends.plans.common import current_rows, history_rows


def test_csv_archive_round_trip(spark, odd, scratch):
    back = archive.county_csv_archive(spark, odd, warehouse=scratch)
    want = current_rows(spark, odd)
    assert back.columns == want.columns
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_archive_keeps_spaces_and_empty_strings(spark, scratch):
    from casetrends import schemas
    from casetrends.plans.archive import write_county_csv
    from casetrends.sources.files import read_county_csv

    import datetime as dt
    # Made-up rows: padded, empty, quoted and NULL text.
    rows = [(1, dt.date(2021, 1, 1), 840, None, "  Pad ", "", 'Say "hi", US', 5, 1, 0, 1, 0,
             dt.datetime(2021, 1, 2, 3, 4, 5, 678901)),
            (2, dt.date(2021, 1, 1), None, 7, None, "Ünïcödé", "a\nb", None, None, None, None,
             None, None)]
    df = spark.createDataFrame(rows, schemas.COUNTY_CURRENT)
    path = scratch + "/csv"
    write_county_csv(df, path)
    back = read_county_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_json_export_round_trip(spark, sf001, scratch):
    back = snapshots.snapshot_json_export(spark, sf001, warehouse=scratch)
    want = snapshots.backfill_rows(spark, sf001)
    b = {(r["date"], r["state"]): r for r in back.collect()}
    w = {(r["date"], r["state"]): r for r in want.collect()}
    assert set(b) == set(w)
    for key, row in w.items():
        for col in ("active_idx", "density_idx"):
            if row[col] is None:
                assert b[key][col] is None
            else:
                assert b[key][col] == pytest.approx(row[col], abs=1e-10)
        assert b[key]["confirmed_daily"] == row["confirmed_daily"]


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    exact_vals = {}
    for r in counties._rate_rows(spark, sf001, "2021-04-04").collect():
        exact_vals.setdefault(r["state"], []).append(r["active_idx"])
    got = {r["state"]: r for r in counties.approx_county_rate_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact_vals)
    for state, vals in exact_vals.items():
        vals.sort()
        n = len(vals)
        assert got[state]["counties"] == n
        for p in (50, 90, 99):
            k = math.ceil(p * n / 100)
            v = got[state][f"p{p}"]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - k) for r in ranks) <= max(0.01 * n, 1)


def test_exact_percentiles_are_lower_percentiles(spark, sf001):
    got = {r["state"]: r for r in counties.county_rate_percentiles(spark, sf001).collect()}
    vals = {}
    for r in counties._rate_rows(spark, sf001, "2021-04-04").collect():
        vals.setdefault(r["state"], []).append(r["active_idx"])
    for state, v in vals.items():
        v.sort()
        for p in (50, 90, 99):
            assert got[state][f"p{p}"] == v[math.ceil(p * len(v) / 100) - 1]


def test_approx_distinct_within_five_percent(spark, sf001):
    from casetrends.functions.dates import report_date_of
    from casetrends.sources.tables import read_county_reports

    rows = read_county_reports(spark, sf001).withColumn("d", report_date_of(F.col("date"))) \
        .where("uid IS NOT NULL AND state IS NOT NULL AND d IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy(
        "state", F.trunc("d", "month")).agg(F.countDistinct("uid")).collect()}
    got = {(r[0], r[1]): r[2] for r in counties.approx_distinct_counties(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_heavy_counties_law(spark, sf001):
    rows = current_rows(spark, sf001).select(
        "uid", F.greatest(F.coalesce("confirmed_daily", F.lit(0)), F.lit(0)).alias("c"))
    sums = {r[0]: r[1] for r in rows.groupBy("uid").agg(F.sum("c")).collect()}
    total = sum(sums.values())
    got = {r["uid"]: r["cases"] for r in counties.approx_heavy_counties(spark, sf001).collect()}
    for uid, s in sums.items():
        if s > 0.01 * total:
            assert uid in got
        if s < 0.005 * total:
            assert uid not in got
    for uid, c in got.items():
        assert abs(c - sums[uid]) <= 0.005 * total


def test_sample_is_reproducible_and_whole(spark, sf001):
    a = counties.county_sample(spark, sf001)
    b = counties.county_sample(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    chosen = {r["uid"] for r in a.select("uid").distinct().collect()}
    full = current_rows(spark, sf001).where(F.col("uid").isin(list(chosen)) if chosen else "false") \
        .where("state IS NOT NULL")
    assert a.count() == full.count()


def test_cluster_laws(spark, sf001):
    feats, names = models.weekly_rate_features(current_rows(spark, sf001))
    x = {r["uid"]: np.array([r[n] for n in names]) for r in feats.collect()}
    got = {r["uid"]: r for r in models.county_trajectory_clusters(spark, sf001, k=3).collect()}
    assert set(got) == set(x)
    clusters = {c: np.mean([x[u] for u in x if got[u]["cluster"] == c], axis=0)
                for c in {r["cluster"] for r in got.values()}}
    assert sorted(clusters) == [0, 1, 2]
    for uid, vec in x.items():
        dists = [np.linalg.norm(vec - clusters[c]) for c in sorted(clusters)]
        assert got[uid]["cluster"] == int(np.argmin(dists))
        assert got[uid]["distance"] == pytest.approx(dists[got[uid]["cluster"]], abs=1e-6)


def test_forecast_law(spark, sf001):
    import datetime as dt
    from pyspark.sql import Window

    cut = dt.date(2021, 3, 21)
    fc = models.state_case_forecast(spark, sf001)
    h = history_rows(spark, sf001)
    w = Window.partitionBy("state").orderBy(F.col("date").desc())
    naive = h.where(F.col("date") <= cut).withColumn("b", F.row_number().over(w)) \
        .where("b <= 7").groupBy("state").agg(F.avg("confirmed_daily").alias("naive"))
    j = fc.join(h.select("state", "date", "confirmed_daily"), ["state", "date"]).join(naive,
                                                                                      "state")
    m = j.agg(F.avg(F.abs(F.col("forecast_confirmed") - F.col("confirmed_daily"))),
              F.avg(F.abs(F.col("naive") - F.col("confirmed_daily")))).first()
    assert m[0] <= m[1] + 1e-9
    rows = fc.collect()
    assert all(r["forecast_confirmed"] >= 0 and math.isfinite(r["forecast_confirmed"])
               for r in rows)
    states_before = {r[0] for r in h.where(F.col("date") <= cut).select("state").distinct()
                     .collect()}
    assert {r["state"] for r in rows} == states_before
    assert len({r["date"] for r in rows}) == 14 and all(r["date"] > cut for r in rows)


def test_similarity_and_lag_brute_force(spark, sf001):
    avg = {}
    for r in states.state_rolling_7day(spark, sf001).collect():
        avg.setdefault(r["state"], {})[r["date"]] = (r["avg7_confirmed"], r["avg7_deaths"])
    got = {(r[0], r[1]): r for r in states.state_curve_similarity(spark, sf001).collect()}
    names = sorted(avg)
    expect = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = sorted(set(avg[a]) & set(avg[b]))
            xa = np.array([avg[a][d][0] for d in common])
            xb = np.array([avg[b][d][0] for d in common])
            if len(common) >= 30 and xa.var() > 0 and xb.var() > 0:
                expect[(a, b)] = np.corrcoef(xa, xb)[0, 1]
    assert set(got) == set(expect)
    for key, c in expect.items():
        assert got[key]["correlation"] == pytest.approx(c, abs=1e-9)
    lags = {r["state"]: r for r in states.state_deaths_lag(spark, sf001).collect()}
    for s, series in avg.items():
        ordered = [series[d] for d in sorted(series)]
        best = None
        for lag in range(29):
            xs = np.array([ordered[i][0] for i in range(len(ordered) - lag)])
            ys = np.array([ordered[i + lag][1] for i in range(len(ordered) - lag)])
            if len(xs) < 30 or xs.var() == 0 or ys.var() == 0:
                continue
            c = np.corrcoef(xs, ys)[0, 1]
            if best is None or c > best[1] + 1e-12:
                best = (lag, c)
        if best is None:
            assert s not in lags
        else:
            assert lags[s]["best_lag"] == best[0]
            assert lags[s]["best_corr"] == pytest.approx(best[1], abs=1e-9)


def test_reporting_delays_brute_force(spark, sf001):
    import os

    import pandas as pd

    raw = pd.read_parquet(os.path.join(sf001, "county_reports.parquet"))
    raw = raw[raw.uid.notna() & raw.date.notna()]
    raw["d"] = pd.to_datetime(raw.date.str[:10], format="%Y-%m-%d", errors="coerce")
    raw = raw[raw.d.notna()]
    ts = raw.ingested_at.dt.tz_convert("UTC").dt.tz_localize(None)
    end = raw.d + pd.Timedelta(days=1)
    raw["lag"] = ((ts - end) / pd.Timedelta(days=1)).apply(math.ceil).clip(lower=0)
    raw["c"] = raw.confirmed_daily.fillna(0).astype("int64")
    raw = raw.sort_values(["ingested_at", "c"])
    got = {(r["report_date"], r["lag"]): r["known"]
           for r in models.county_reporting_delays(spark, sf001).collect()}
    # The last lag stands for the final count: every version, however late.
    for lag in (0, 1, 3, 10, 29, 30):
        landed = raw if lag == 30 else raw[raw.lag <= lag]
        seen = landed.groupby(["uid", "d"]).tail(1)
        want = seen.groupby("d").c.sum()
        for day, value in want.items():
            assert got[(day.date(), lag)] == value


def test_reproduction_number_brute_force(spark, sf001):
    weights = models.serial_interval_weights()
    hist = {}
    for r in history_rows(spark, sf001).collect():
        hist.setdefault(r["state"], {})[r["date"].toordinal()] = max(r["confirmed_daily"], 0)
    got = {(r["state"], r["date"].toordinal()): r
           for r in models.reproduction_number(spark, sf001).collect()}
    for state, series in list(hist.items())[:4]:
        for day in sorted(series)[::37]:
            lam = lambda t: sum(series.get(t - k, 0) * w for k, w in enumerate(weights, 1))
            window = [t for t in range(day - 6, day + 1) if t in series]
            cases = sum(series[t] for t in window)
            infl = sum(lam(t) for t in window)
            row = got[(state, day)]
            assert row["infectiousness"] == pytest.approx(lam(day))
            if infl > 0:
                assert row["r_mean"] == pytest.approx((1 + cases) / (1 / 5 + infl))
                assert row["r_lower"] <= row["r_mean"] <= row["r_upper"]
            else:
                assert row["r_mean"] is None


def test_anomaly_expectations_are_trailing_medians(spark, sf001):
    rows = {}
    for r in current_rows(spark, sf001).collect():
        rows.setdefault(r["uid"], []).append((r["report_date"], r["confirmed_daily"]))
    got = {(r["uid"], r["report_date"]): r for r in models.county_anomaly_scores(spark, sf001)
           .collect()}
    assert len(got) == sum(len(v) for v in rows.values())
    for uid, series in list(rows.items())[:5]:
        series.sort()
        for i in range(0, len(series), 23):
            prev = [c for _, c in series[max(0, i - 14):i] if c is not None]
            want = float(np.median(prev)) if prev else None
            assert got[(uid, series[i][0])]["expected_confirmed"] == want


def test_csv_archive_replaces_only_written_dates(spark, sf001, scratch):
    import datetime as dt

    from casetrends.plans.archive import write_county_csv
    from casetrends.sources.files import read_county_csv

    rows = current_rows(spark, sf001).where(F.col("report_date") >= dt.date(2021, 4, 1))
    path = scratch + "/csv"
    write_county_csv(rows, path)
    changed = rows.where(F.col("report_date") == dt.date(2021, 4, 4)) \
        .withColumn("confirmed_daily", F.lit(-1).cast("bigint"))
    write_county_csv(changed, path)
    back = read_county_csv(spark, path)
    assert back.count() == rows.count()
    by_day = {r[0]: r[1] for r in back.groupBy("report_date")
              .agg(F.min("confirmed_daily")).collect()}
    assert by_day[dt.date(2021, 4, 4)] == -1
    assert all(v != -1 or d == dt.date(2021, 4, 4) for d, v in by_day.items())
    kept = back.where(F.col("report_date") < dt.date(2021, 4, 4))
    assert kept.exceptAll(rows.where(F.col("report_date") < dt.date(2021, 4, 4))).count() == 0


def test_county_extract_state_filter_is_exact(spark, odd):
    from casetrends.plans.archive import county_extract

    rows = current_rows(spark, odd).where(F.col("report_date").between("2021-03-01",
                                                                        "2021-03-05"))
    states = [r[0] for r in rows.select("state").distinct().collect() if r[0] is not None]
    name = sorted(states)[0]
    got = county_extract(spark, odd, "2021-03-01", "2021-03-05", state=name)
    assert got.count() == rows.where(F.col("state") == name).count()
    assert {r["state"] for r in got.select("state").distinct().collect()} == {name}
    padded = county_extract(spark, odd, "2021-03-01", "2021-03-05", state=name + " ")
    assert padded.count() == rows.where(F.col("state") == name + " ").count()


def test_json_export_writes_explicit_nulls(spark, sf001, scratch):
    import glob
    import json

    snapshots.snapshot_json_export(spark, sf001, warehouse=scratch).count()
    lines = [json.loads(line) for f in glob.glob(scratch + "/snapshot_json/date=*/*.json")
             for line in open(f, encoding="utf-8")]
    assert lines
    assert all("active_idx" in row and "density_idx" in row for row in lines)
    assert any(row["density_idx"] is None for row in lines)


def test_daily_pivot_matches_history(spark, sf001):
    wide = states.state_daily_pivot(spark, sf001).collect()
    hist = {(r["date"], r["state"]): r["confirmed_daily"]
            for r in history_rows(spark, sf001).collect()}
    names = {s for _, s in hist}
    assert len(wide) == len({d for d, _ in hist})
    for row in wide:
        values = row.asDict()
        d = values.pop("date")
        assert set(values) == names
        for state, v in values.items():
            assert v == hist.get((d, state))


def test_sample_size_per_state_within_bound(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = current_rows(spark, folder).where("state IS NOT NULL")
    latest = rows.groupBy("uid").agg(F.max_by("state", "report_date").alias("state"))
    n = {r["state"]: r["count"] for r in latest.groupBy("state").count().collect()}
    chosen_uids = counties.county_sample(spark, folder).select("uid").distinct()
    chosen = {r["state"]: r["count"] for r in latest.join(chosen_uids, "uid")
              .groupBy("state").count().collect()}
    for state, total in n.items():
        expected = total * 0.05
        assert abs(chosen.get(state, 0) - expected) <= max(3, 3 * math.sqrt(expected))


def test_clusters_that_do_not_converge_are_an_error(spark, sf001):
    assert models.county_trajectory_clusters(spark, sf001).select("cluster").distinct().count() == 8
    with pytest.raises(RuntimeError):
        models.county_trajectory_clusters(spark, sf001, max_iter=1, attempts=1)


def test_clustering_ends_despite_rounding_and_reads_few_parts(spark, sf001, monkeypatch):
    from pyspark.ml.clustering import KMeans

    fit, runs = KMeans.fit, []
    monkeypatch.setattr(KMeans, "fit", lambda self, rows: runs.append((self.getTol(), rows.rdd.getNumPartitions())) or fit(self, rows))
    models.county_trajectory_clusters(spark, sf001, k=3)
    assert runs and all(0 < tol < 1e-6 and parts <= spark.sparkContext.defaultParallelism for tol, parts in runs)
