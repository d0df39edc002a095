"""DataFrame -> DataFrame operators of the scorecard and its audits."""
