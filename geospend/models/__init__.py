"""Small statistical models that are fitted and applied on Spark."""
