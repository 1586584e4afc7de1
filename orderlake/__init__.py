"""orderlake: Spark jobs for a stream of retail order events.

Orders arrive as JSON messages on a topic. They are parsed into a bronze
table, cleansed and deduplicated into a silver table, and rolled up into
one-minute event-time sales windows per region and province in a gold
table. Dashboard metrics, data-quality reports and archive tooling read
those layers. Every transformation is a DataFrame function that works on
batch and streaming input alike; I/O sits in ``sources`` and ``streaming``.

Where to start:

- ``orderlake.plans.ingest`` and ``orderlake.plans.reports``: one runnable job
  per pipeline step or report, each taking ``(spark, tables_dir)``;
- ``orderlake.streaming.jobs.run_medallion``: the three chained streams;
- ``orderlake.plans.layers``: ``to_bronze``, ``to_silver`` and ``to_gold``;
- ``python -m orderlake list``: the jobs from the command line.
"""

__version__ = "0.1.0"
