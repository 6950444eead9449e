"""errata: Spark jobs that build and audit critical-error datasets for machine translation.

The package turns stored web fetches, English-German sentence pairs, a log of
language-model calls and a held-out id list into a training split, a judged
evaluation table and a set of audit reports.  Every job is a plain
``DataFrame -> DataFrame`` composition that Catalyst plans; Python runs inside
tasks only for HTML parsing and for calling a model.

Subpackages
-----------
``functions``  column expressions: white space, labels, ratings, HTML helpers
``sources``    table loading and the tab-separated stage-file format
``operators``  table-level operators (dataset assembly, call log, web, model)
``plans``      end-to-end jobs of ``(spark, data_dir)`` over the stored tables
``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
