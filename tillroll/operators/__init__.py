"""Operators over DataFrames: cleaning, revenue, ranking, RFM, live feed and
sampling.  Each is a plain function from DataFrames to a lazy DataFrame,
except where noted (ranking materializes a checkpoint on purpose)."""
