"""Reports, grouped by subject.

Each report has two functions: a DataFrame transformation, and an entry point that takes
``(spark, data_dir)`` and runs it on a directory of input tables. The ``.sql`` file of the same name
contains the equivalent query in plain SQL.
"""
