"""Statistical models. Time series models are fitted per key, in parallel, on counts aggregated by Spark."""
