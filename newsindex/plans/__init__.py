"""Jobs: each takes a Spark session and a tables root and returns a DataFrame."""
