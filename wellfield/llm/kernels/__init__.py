"""Array kernels that run within a single Spark task on a bounded chunk of the corpus."""
