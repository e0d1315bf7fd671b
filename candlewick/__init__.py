"""candlewick: Spark-native storage, features, reports and forecasts for one-minute market bars.

Sub-packages:

* ``sources``   - landed exchange responses, the bronze/silver tables and their sinks
* ``functions`` - column expressions shared by the operators (casts, epoch times, ratios)
* ``operators`` - DataFrame operators: deduplication, row windows, reports, quality checks,
  forecasting and scoring
* ``plans``     - whole jobs that read a folder of tables and chain the operators
* ``streaming`` - Structured Streaming versions of ingestion, quarantine and upserts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
