"""Customer-profile sync on Spark.

The package attributes users to signup channels from product event logs,
builds one profile row per account from applications, enrolments, card
records and stage catalogues, cleans a text extract of profiles into sparse
attribute records, and delivers them to an HTTP API in numbered batches with
one retry and a queryable ledger.

Layout:

* ``sources``   - declared schemas, table readers, CSV extract reader, sinks.
* ``functions`` - column expressions (JSON text, phones, flags, lists, trim).
* ``operators`` - DataFrame-to-DataFrame operators, one module per area.
* ``plans``     - end-to-end jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of signup attribution.
"""

__version__ = "0.1.0"
