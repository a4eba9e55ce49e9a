"""DataFrame-to-DataFrame transformations.

Operators are independent of input and output paths. Most are lazy. Those that iterate, sample for hot keys or reuse a
result run Spark jobs eagerly and store intermediate results under `spark.checkpoint.dir`.
"""
