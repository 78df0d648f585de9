"""tristat: trigram statistics and deleted-estimation language models on Spark.

The package turns landed n-gram records, raw documents or text lines into
trigram fold counts, count-of-count classes, held-out totals and a smoothed
trigram probability table ordered for next-word lookup.  It also counts terms
and tokens, reads and repairs saved text stages of earlier runs, and keeps
counts current over streams of landing records.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes down the work.

Subpackages:

* ``functions`` -- column expressions (record keys, folds, strict number parsing,
  tokenizers) shared by all operators.
* ``sources``   -- table readers with declared schemas, TSV stage readers and
  writers, total files and sharded exports.
* ``operators`` -- relational building blocks: records, counting, estimation,
  ordering, lookup, terms, sketches, evaluation and saved-run handling.
* ``plans``     -- whole jobs that chain operators and write their stages, and
  the query functions that run them over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the landing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
