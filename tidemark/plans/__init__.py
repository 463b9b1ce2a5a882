"""Whole jobs: each function takes a session and the folder of input tables and returns a result.

Every job reads the input tables (or data Spark derives from them), so its
work grows with them.  Jobs that write take their output folder from the
session's shared checkpoint folder (see ``tidemark.workspace``).
"""
