"""High-level entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries compute their results from the directory's input tables, reusing any stage outputs stored
there. Entry points that write tables also take an ``output_dir``, which defaults to a new scratch
directory. For custom settings or sources, use ``Fleet`` and the operators directly.

``sql/`` contains equivalent plain SQL queries, used as readable reference definitions in the tests.
"""
