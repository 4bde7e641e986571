"""Named jobs of the filing workload.

Each job takes a Spark session and the folder holding the workload's tables, runs one
question end to end with its standard parameters (every parameter can be overridden by
keyword), and returns the result as a lazy DataFrame. Jobs that copy or write also leave their
tables under the session's shared checkpoint folder.

Some modules carry DuckDB SQL constants (``*_SQL``) that state what a job returns, over views
named after the tables; the tests compare each job with its SQL.
"""
