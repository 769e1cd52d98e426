"""Approximate distinct counts stay within 5% of the exact ones."""

from panelkpi.operators import national as na
from panelkpi.operators import providers as pr
from panelkpi.operators import regions as rg
from panelkpi.plans.load import load


def test_providers_per_month_within_five_percent(spark, sf001):
    panel = load(spark, sf001).panel
    exact = {r.date: (r.rows, r.providers) for r in na.monthly_coverage(panel).collect()}
    for r in na.approx_providers_per_month(panel).collect():
        rows, providers = exact[r.date]
        assert r.rows == rows
        assert abs(r.approx_providers - providers) <= 0.05 * providers


def test_providers_per_region_within_five_percent(spark, sf001):
    regional = rg.regional_rows(pr.eligible_months(load(spark, sf001).panel, keep_all_columns=True))
    exact = {r.region: r.num_trusts for r in rg.regional_performance(regional).collect()}
    for r in rg.approx_providers_per_region(regional).collect():
        assert abs(r.approx_trusts - exact[r.region]) <= 0.05 * exact[r.region]
