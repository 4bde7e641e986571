"""Filinglake: filing lookup and bulk mirroring on Spark.

Selections, manifests, copy ledgers and usage totals are DataFrames; executors move the bytes.

Subpackages:

* ``functions`` -- column expressions (accession spellings, URLs, reply decoding, query strings).
* ``sources`` -- table locations, object stores and the paged reply source.
* ``operators`` -- DataFrame-to-DataFrame building blocks (filters, joins, chains, ledgers, copies).
* ``plans`` -- named end-to-end jobs that read a table folder and return a result.
* ``streaming`` -- incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
