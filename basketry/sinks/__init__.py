"""Publishing DataFrames as labelled, load-date partitioned external tables."""
