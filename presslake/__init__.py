"""Batch and streaming analytics for a news site, written as Spark jobs.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame.
Jobs are defined in the packages listed in ``presslake.cli.JOB_PACKAGES``; ``functions``,
``operators`` and ``sources`` provide shared utilities.
"""

__version__ = "0.1.0"
