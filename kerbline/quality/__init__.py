"""Data quality check definitions, the jobs that run them, and diagnostics for rows dropped from the marts."""
