"""Workflows that combine several jobs: maintenance, dashboard, named reports, SQL and exports."""
