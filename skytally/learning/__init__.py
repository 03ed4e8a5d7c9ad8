"""Machine learning jobs on historical flights: prediction, clustering and outlier scoring."""
