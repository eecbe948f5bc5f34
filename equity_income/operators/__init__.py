"""Table operators: staging, metrics, reports, leaderboards and data quality."""
