"""End-to-end jobs. Each takes a session and the folder holding the stored
tables, composes operators, and returns the result DataFrame; jobs whose
result is also a written table write it under the shared checkpoint folder.

Oracle SQL for a job, where its result can be stated in SQL, sits beside the
job as ``<job>.sql`` and is written for DuckDB over the same tables.
"""
