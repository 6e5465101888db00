"""Batch jobs, grouped by subject area.

Each job takes a Spark session and `data` (a directory of tables or a `Tables` object) and returns
a DataFrame. Jobs that also write output take an `output_dir`, which defaults to a new directory
on shared storage. A `.sql` file next to a job defines the same result in plain SQL (see
`tieout.sql_definitions`).
"""
