"""Cohort analysis jobs that track claimants from their entry week."""
