"""Jobs without an exact SQL statement: checked against brute force or stated error bounds."""

import numpy as np
import pytest

from compare import duck
from velofleet.operators import profile
from velofleet.plans import catalog


def test_pricing_model_matches_least_squares(spark, sf_dir):
    con = duck(sf_dir)
    df = con.execute("""
        SELECT CAST(gross_amount AS DOUBLE) AS y,
               (epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 60000000.0 AS minutes,
               start_lat, start_lng, end_lat, end_lng
        FROM ride_history WHERE gross_amount IS NOT NULL AND start_lat IS NOT NULL
          AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL""").fetchdf()
    p1, p2 = np.radians(df.start_lat), np.radians(df.end_lat)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(
        (np.radians(df.end_lng) - np.radians(df.start_lng)) / 2) ** 2
    km = 2 * 6378168.0 * np.arcsin(np.sqrt(np.minimum(h, 1))) / 1000
    x = np.column_stack([np.ones(len(df)), df.minutes, km])
    coef, *_ = np.linalg.lstsq(x, df.y, rcond=None)
    resid = df.y - x @ coef
    r2 = 1 - (resid ** 2).sum() / ((df.y - df.y.mean()) ** 2).sum()
    got = catalog.pricing_model(spark, sf_dir).first()
    assert got["rows"] == len(df)
    for value, expected in zip((got["intercept"], got["per_minute"], got["per_km"], got["r2"]),
                               (*coef, r2)):
        assert value == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_approx_quartiles_within_rank_error(spark, sf_dir):
    exact = catalog.describe_numeric(spark, sf_dir).toPandas().set_index("measure")
    approx = catalog.approx_describe_numeric(spark, sf_dir).toPandas().set_index("measure")
    values = profile.ride_measures(catalog._tables(spark, sf_dir).ride_history).toPandas()
    for measure, row in approx.iterrows():
        e = exact.loc[measure]
        assert row["count"] == e["count"] and row["min"] == e["min"] and row["max"] == e["max"]
        assert row["mean"] == pytest.approx(e["mean"], rel=1e-9)
        assert row["stddev"] == pytest.approx(e["stddev"], rel=1e-9)
        v = np.sort(values[values.measure == measure].value.dropna().to_numpy())
        n = len(v)
        for p, q in zip((0.25, 0.5, 0.75), ("q25", "q50", "q75")):
            ranks = np.nonzero(v == row[q])[0]
            assert len(ranks) > 0
            target = p * (n - 1)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf_dir):
    exact = catalog.distinct_counts(spark, sf_dir).toPandas().set_index("column_name")
    approx = catalog.approx_distinct_counts(spark, sf_dir).toPandas().set_index("column_name")
    for column, row in approx.iterrows():
        truth = exact.loc[column, "distinct_values"]
        assert abs(row["distinct_values"] - truth) <= 0.05 * truth
        assert (row["distinct_values"] == 0) == (truth == 0)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_bracketed_quartiles_are_exact(spark, root_name, sf_dir, odd_dir):
    root = sf_dir if root_name == "sf0.01" else odd_dir
    con = duck(root)
    long = profile.ride_measures(catalog._tables(spark, root).ride_history)
    # A tiny group limit and a coarse sketch force the bracket path for every measure.
    summary = profile.exact_summary(long, ["measure"])
    got = {r["measure"]: r for r in summary.collect()}
    forced = profile.exact_quartiles(long, ["measure"], accuracy=500).collect()
    expected = con.execute(profile.DESCRIBE_NUMERIC_SQL).fetchdf().set_index("measure")
    for r in forced:
        name = {0.25: "q25", 0.5: "q50", 0.75: "q75"}[r["p"]]
        assert r["q"] == pytest.approx(expected.loc[r["measure"], name], rel=1e-12, abs=1e-12)
        assert got[r["measure"]][name] == pytest.approx(expected.loc[r["measure"], name], rel=1e-12, abs=1e-12)
