"""Batch jobs, grouped by topic. Each takes a SparkSession and the location of its inputs.

Jobs that write output also take `out_dir`. Most jobs have a matching .sql file of the same name,
an independent reference query that the tests compare the job's result against.
"""
