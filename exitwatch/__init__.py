"""exitwatch: early-warning analytics for entity-by-period panels on Spark.

The library turns drifting yearly survey files into typed panels, scores their
data quality, derives exit labels (including silent drop-offs), builds
point-in-time cohorts with look-back trend features, fits and calibrates exit
models with entity-grouped cross-validation, and publishes ranked, explained
watchlists and backtests.  Every step is a DataFrame job.
"""

__version__ = "0.1.0"
