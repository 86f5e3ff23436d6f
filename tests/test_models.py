"""The published models equal their oracle SQL, on clean and on odd data."""

import pytest

from forgepulse import jobs
from forgepulse.plans import contributors, facts, staging
from tests.compare import assert_same

CASES = [
    ("stg_github_commits", staging.STG_GITHUB_COMMITS_SQL, ()),
    ("stg_github_pull_requests", staging.STG_GITHUB_PULL_REQUESTS_SQL, ()),
    ("stg_github_issues", staging.STG_GITHUB_ISSUES_SQL, ("labels",)),
    ("fact_pull_requests", facts.FACT_PULL_REQUESTS_SQL, ()),
    ("fact_issues", facts.FACT_ISSUES_SQL, ("labels",)),
    ("dim_contributors", contributors.DIM_CONTRIBUTORS_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_model_matches_oracle_sql(spark, data_root, scale, name, sql, json_cols):
    folder = f"{data_root}/{scale}"
    assert_same(getattr(jobs, name)(spark, folder), folder, sql, json_cols)
