"""Descriptions published with each relation, as table and column comments."""

TABLES = {
    "stg_github_commits": "One row per commit record: its latest snapshot, typed.",
    "stg_github_pull_requests": "One row per pull request record: its latest snapshot, typed.",
    "stg_github_issues": "One row per issue record: its latest snapshot, typed.",
    "int_pull_requests": "Pull requests with merge flag and whole-hour cycle time.",
    "int_issues": "Issues with closed flag and whole-hour resolution time.",
    "dim_contributors": "One row per commit or pull request author.",
    "fact_pull_requests": "Pull request transactions, drafts and bots included.",
    "fact_issues": "Issue transactions, bots included.",
    "fact_issues_monthly": "KPI 1: issues opened and closed per complete month.",
    "fact_pull_requests_monthly": "KPI 2: merged human pull requests and mean cycle time per complete month.",
    "mart_contributor_concentration": "KPI 3: fewest authors covering 80 percent of merges per complete quarter.",
    "mart_contributor_activity": "Activity of each active human contributor, busiest first.",
}

COLUMNS = {
    "author_id": "Account id of the author, as decimal text.",
    "author_login": "Account login, as last seen.",
    "is_bot": "Account type is Bot or the login contains 'bot'; null when unknown.",
    "pr_number": "Pull request number, as text.",
    "issue_number": "Issue number, as text.",
    "commit_sha": "Commit sha.",
    "is_merged": "merged_at is set.",
    "is_closed": "closed_at is set.",
    "cycle_time_hours": "Whole hours from creation to merge, truncated toward zero.",
    "resolution_time_hours": "Whole hours from creation to close, truncated toward zero.",
    "month": "First instant of the UTC month.",
    "quarter": "First instant of the UTC quarter.",
    "is_active": "Last contribution within three calendar months of the run date.",
    "first_contribution_at": "Earliest commit author date or pull request creation.",
    "last_contribution_at": "Latest commit author date or pull request creation.",
}
