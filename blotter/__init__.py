"""Incident analytics on Spark.

Load police incident exports, type them, and answer what happens, where and when:
category and district rankings, counts inside a rectangle, monthly and hourly
profiles, drill-downs into the busiest districts, data-quality checks, spatial
assignment, update-feed merges and streaming jobs. Every analysis is a lazy
``DataFrame -> DataFrame`` function, so Catalyst plans the whole chain.
"""

