"""Jobs: each takes a session and the folder of landed tables, runs one
warehouse task on Spark and returns its result as a DataFrame."""
