"""utxolake: Spark jobs that turn a UTXO chain's block feed into lake and relational tables.

The package is organised by what a job does:

* ``sources``    typed readers for the landed feed and for the exported lake
* ``functions``  column expressions shared by the jobs (hex text, u64 wrapping, TAI64 time,
                 UTXO keys, enum vocabularies) and the wire-document cleaners
* ``operators``  DataFrame -> DataFrame jobs: normalisation, lake projections, the relational
                 model, UTXO state, lookups, batching and analytics
* ``plans``      multi-step jobs that write files: range-file and hourly exports, backfills,
                 the relational model load and wire-record quarantine
* ``streaming``  Structured Streaming jobs: contiguous admission, tumbling height windows,
                 the resumable lake export and keyed upserts
"""

__version__ = "0.1.0"
