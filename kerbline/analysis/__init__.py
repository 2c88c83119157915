"""Pace, driving and track analyses built on the staging models and lap traces."""
