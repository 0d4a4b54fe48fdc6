"""The jobs: functions of a session and a data folder that return their result as a DataFrame.

Jobs that write tables also take an `output_dir`, and use a new scratch folder without one.
Beside each module of jobs, a `_sql` module states the same results as plain DuckDB SQL, which the
tests compare them with.
"""
