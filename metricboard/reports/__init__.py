"""Reports on source data, projects, contributors, result tables and sync runs."""
