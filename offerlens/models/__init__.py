"""Statistical models. Calling one triggers Spark jobs; only coefficients leave the cluster."""
