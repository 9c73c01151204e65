"""Reports on the run logs and billing records of the jobs and flows that maintain the tables.

A flow is a set of tables that are refreshed together. The logs have one row per clock hour that
a run spans, and only the final row has a result state. Rows may be missing or duplicated.
"""
