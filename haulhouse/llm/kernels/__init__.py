"""Array kernels that process one bounded batch inside a task. Spark determines how rows are batched."""
