"""Jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the tables it needs, composes operators into one lazy plan and,
where its results must persist (store tables, quarantine, fitted state),
writes them under the session's output root.  Jobs that write return the
written table read back, which also cuts the lineage of later work.
"""
