"""The hospitality mart: staging, dimensions, facts, checks and reports."""
