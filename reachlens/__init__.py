"""reachlens: reach and overlap of advertising audiences on Spark.

The library rolls an ad impression log up into tables of mergeable
distinct-count sketches (Theta sketches by default) with exact impression and
click totals, and answers audience questions from them: how many distinct
cookies a set of ads, sites or segments reached, and how much one audience
overlaps each segment.  Every operator is a lazy DataFrame transformation over
Spark built-ins, so Catalyst plans the work and it scales out with the cluster.

Layout:

- ``reachlens.functions``  column expressions and aggregates over sketches
- ``reachlens.sources``    typed readers and writers for logs and rollups
- ``reachlens.operators``  filters, rollups and audience queries
- ``reachlens.plans``      table-level jobs: batch requests, reports, audits
- ``reachlens.streaming``  Structured Streaming rollups
- ``reachlens.jobs``       each job as a function of (spark, data_dir)
"""

__version__ = "0.1.0"
