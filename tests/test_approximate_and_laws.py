"""Approximate aggregates within their stated error, and laws of the randomized jobs, on real tables."""

import numpy as np
from support import duck

from donorlens import jobs

GIFTS = """
WITH g AS (
  SELECT DISTINCT r.txn_id, r.account_id, r.net_amount, b.fiscal_year
  FROM receipts r JOIN receipt_batches b ON b.batch_id = r.batch_id
  WHERE r.net_amount > 0 AND r.transaction_type_code IN ('PAYMENT', 'SOFT_PAYMENT')
),
acct_region AS (
  SELECT a.account_id, arg_min(r.region_code, a.address_id) AS region_code
  FROM postal_addresses a JOIN region_lookup r ON r.state_code = a.state_code
  WHERE a.account_id IS NOT NULL GROUP BY a.account_id
)
"""


def test_approx_distinct_donors_within_tolerance(spark, sf01):
    exact = duck(
        sf01,
        GIFTS
        + """SELECT ar.region_code, count(DISTINCT g.account_id) AS n FROM g LEFT JOIN acct_region ar
             ON ar.account_id = g.account_id GROUP BY ar.region_code""",
    )
    want = {r.region_code if isinstance(r.region_code, str) else None: r.n for r in exact.itertuples()}
    got = {r["region_code"]: r["approx_donors"] for r in jobs.approx_distinct_donors_by_region(spark, sf01).collect()}
    assert set(got) == set(want)
    for region, n in want.items():
        assert abs(got[region] - n) <= max(2, 0.05 * n)


def test_approx_gift_quantiles_within_rank_tolerance(spark, sf01):
    gifts = duck(sf01, GIFTS + "SELECT fiscal_year, net_amount FROM g WHERE fiscal_year IS NOT NULL")
    got = {r["fiscal_year"]: r for r in jobs.approx_gift_quantiles(spark, sf01).collect()}
    assert set(got) == set(gifts["fiscal_year"].unique())
    for year, part in gifts.groupby("fiscal_year"):
        values = np.sort(part["net_amount"].astype(float).to_numpy())
        n = len(values)
        assert got[year]["gifts"] == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = float(got[year][col])
            positions = np.flatnonzero(np.isclose(values, v))
            assert len(positions), f"{col} of {year} is not a gift amount"
            assert np.min(np.abs(positions + 1 - p * n)) <= 0.01 * n + 1


def test_stratified_folds_laws_on_the_cohort(spark, sf01):
    folds = jobs.stratified_folds(spark, sf01).toPandas()
    dead = jobs.build_modelling_table(spark, sf01).where("death_flag = 1").count()
    assert len(folds) == dead and folds["family_id"].is_unique
    counts = folds.groupby(["bequest_received", "fold"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()


def test_smote_balances_the_deceased_cohort(spark, sf01):
    for job in (jobs.smote_oversample, jobs.approx_smote_neighbours):
        out = job(spark, sf01).toPandas()
        originals = out[~out["synthetic"]]
        labels = out["bequest_received"].value_counts()
        assert labels[0] == labels[1]
        assert set(out[out["synthetic"]]["family_id"]) <= set(originals[originals["bequest_received"] == 1]["family_id"])
        assert all(len(f) == 19 for f in out["features"])
