"""forgelens: software-development history turned into analysis-ready tables with Spark.

Commits and code reviews are joined to merged identities and their employers,
repositories to projects, and times normalised; the results are written as
report files or loaded into search indexes. Every dataset is a lazy Spark
DataFrame built from the source tables of one community.
"""

__version__ = "0.1.0"
