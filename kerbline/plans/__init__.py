"""Logical plans for the warehouse models: raw tables, staging views and marts."""
