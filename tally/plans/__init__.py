"""Reports and jobs composed from the sources, operators and sinks.

Each report has a DataFrame function (inputs are DataFrames, output is a lazy DataFrame) and a
``run_<name>(spark, tables_dir)`` form that reads the Parquet tables of a folder. Where a report's
result can be stated in plain SQL, the SQL sits beside it as a constant named for what it computes;
the tests compare the two.
"""
