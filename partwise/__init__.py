"""partwise: Spark jobs for a custom-manufacturing marketplace.

The package turns marketplace exports (posts with key/value attributes, raw
project, part and manufacturer rows, purchase-order lines and JSON files
extracted from technical drawings) into typed tables, marketplace reports,
drawing features and a part-price regression model.  Every job is a
DataFrame plan, so Catalyst prunes columns, pushes filters into the Parquet
scans and chooses the join strategies.

Layout
------
``functions``  column expressions (id-list decoding, interval labels, ...)
``sources``    readers and writers (Parquet catalogs, drawing trees, JDBC)
``operators``  table-level transforms (entities, drawings, pairs, reports)
``ml``         the price model: vocabulary, encoding, training, scoring
``plans``      jobs that compose operators over a folder of source tables
``streaming``  incremental versions of the ingest and report jobs
"""

__version__ = "0.1.0"
