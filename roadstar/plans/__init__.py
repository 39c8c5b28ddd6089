"""The jobs: warehouse builds, quality checks, reports and models.

Every public job takes ``(spark, location)`` where ``location`` holds the load's
inputs, and returns a DataFrame.  Builders that take DataFrames sit beside
them so that jobs compose without re-reading their inputs.
"""
