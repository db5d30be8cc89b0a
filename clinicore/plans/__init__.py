"""Table specs, cleaning plans, the analysis view, reports and jobs."""
