"""Document quality scoring from text statistics, using only built-in Spark SQL functions."""
