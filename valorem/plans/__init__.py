"""The named analyses.

Each analysis is a pure function of input DataFrames with the parameters of
the question as keyword defaults, plus a ``run_<name>(spark, root)`` entry that
reads the tables below ``root`` and returns the lazy result.
"""
