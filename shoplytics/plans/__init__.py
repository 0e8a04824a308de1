"""Jobs: each reads the marketplace tables from a folder, runs one piece of the shopper
analytics on Spark and returns its result as a DataFrame, writing tables where the job's
output feeds later jobs."""
