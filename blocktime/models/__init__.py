"""Statistical models of delays, fitted and applied on Spark."""
