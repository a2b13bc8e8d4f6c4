"""claimsmith: healthcare claims reporting and licensing-record migration on Spark.

The package is a set of DataFrame transformations:

* ``claimsmith.sources``   declared table schemas, table loading and the write helpers
  (partition-replacing snapshots, append-only logs, new-location table states).
* ``claimsmith.functions`` shared column expressions (month ids, exact half-away rounding,
  the licence-type crosswalk, description cleanup, legacy date parsing).
* ``claimsmith.operators`` set-based table changes: update-from, conditional update,
  fill-missing, insert-missing, distributed id assignment, audit stamping, change preview.
* ``claimsmith.plans``     the jobs: monthly claim metrics, the payer report, the
  pharmacy-to-professional look-back check, the licence-class migration and the
  received-date backfill, with their stages and variants.
* ``claimsmith.streaming`` incremental versions of the jobs on Structured Streaming.
* ``claimsmith.llm``       optional: operators that prepare text corpora for model training.
* ``claimsmith.runs``      ready-to-run jobs over a folder of Parquet tables with the
  standard reporting parameters; ``python -m claimsmith`` runs one of them from the
  command line.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
