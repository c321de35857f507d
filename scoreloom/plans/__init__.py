"""Ready-made batch jobs.

A job takes a session and the folder that holds the tables, and returns a DataFrame. Jobs that
write also take an ``output`` location; without one they use a fresh shared work folder. A
``*_SQL`` constant beside a job states the same result in DuckDB's dialect, and the tests hold
the job to it.
"""
