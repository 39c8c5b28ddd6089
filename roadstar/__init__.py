"""roadstar: a Spark-native traffic warehouse.

Loads hourly road-traffic counts, local-authority lookups and a free-text
weather log into a star schema (five dimensions and one fact table) and runs
quality checks, reports, graph, sketch, model and streaming jobs over the same
inputs.  Every job is a Spark DataFrame plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
