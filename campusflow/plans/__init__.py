"""Report plans: DataFrame-in, DataFrame-out functions per reporting area."""
