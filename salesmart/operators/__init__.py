"""DataFrame operators of the warehouse: pure functions from DataFrames to a
lazy DataFrame (key assignment checkpoints, and says so)."""
