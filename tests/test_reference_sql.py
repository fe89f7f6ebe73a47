"""Each query with reference SQL returns exactly the SQL's rows.

The DataFrame code and the SQL are independent formulations (aggregated
first-row minima versus ranked windows, decimal means versus integer
arithmetic), so agreement on the dirty and the odd landing areas is a strong
check of both.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck
from revmart import jobs
from revmart.operators import  marts, staging
from revmart.plans import inventory

CASES = {
    "discover_files": inventory.DISCOVER_FILES_SQL,
    "pending_files": inventory.PENDING_FILES_SQL,
    "scan_sales_files": inventory.SCAN_SALES_FILES_SQL,
    "rebuild_raw_from_drops": inventory.RAW_SALES_SQL,
    "stg_sales": staging.STG_SALES_SQL,
    "line_revenue": staging.LINE_REVENUE_SQL,
    "staging_rejects": staging.STAGING_REJECTS_SQL,
    "fct_daily_revenue": marts.FCT_DAILY_REVENUE_SQL,
    "fct_product_summary": marts.FCT_PRODUCT_SUMMARY_SQL,
    "fct_region_summary": marts.FCT_REGION_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root).sql(CASES[name]).fetchall()
    assert_same_rows(got, want)
