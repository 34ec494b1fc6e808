"""Change data capture on Spark, from CSV files and a source table via a topic to a data lake."""

__version__ = "0.1.0"
