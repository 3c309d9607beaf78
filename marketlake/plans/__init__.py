"""End-to-end jobs: read tables, run operators, write results, report."""
