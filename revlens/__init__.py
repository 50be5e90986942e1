"""Review analytics on Spark.

The library turns raw exports of reviews, businesses, a friendship graph, a
sentiment lexicon and a stop-word list into analytic results: review statistics,
sentiment rankings, city summaries and graph measures. Every operator takes and
returns lazy DataFrames, so Catalyst plans each query as a whole and the same
code runs on a laptop or a cluster.

Layout:

- ``revlens.sources``: explicit-schema readers of the raw tables and result sinks.
- ``revlens.functions``: column expressions (base64 bodies, epoch dates,
  tokenization, statistics) shared by the operators.
- ``revlens.operators``: table-level operators, grouped by subject.
- ``revlens.plans``: ranking helpers and the named jobs that read a folder of
  tables and return one result DataFrame each.
- ``revlens.streaming``: Structured Streaming versions of the ingest and the
  running aggregates.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
