"""Jobs that read sources, run operators and keep tables up to date. All jobs are safe to rerun."""
