"""Multi-step jobs that take DataFrames as input and commit their results to an output folder."""
