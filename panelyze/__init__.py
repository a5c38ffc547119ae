"""panelyze: panel analytics on Apache Spark.

Builds entity-by-period panels from raw statistical series, labels each row as
above or below its period's average rate, profiles CSV collections, and trains,
tunes and evaluates logistic-regression models on the labelled panel.  Every
operator is a DataFrame-to-DataFrame function so that Catalyst plans the whole
job; results (including the data behind charts) come back as DataFrames.
"""

__version__ = "0.1.0"
