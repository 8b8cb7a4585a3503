"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package. In addition to Spark, it requires numpy,
pandas, pyarrow, tokenizers and xxhash on every node. Operators materialize reused results under
``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
