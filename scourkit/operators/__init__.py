"""Table operators: relational steps, NULL policies, ranking, sampling,
sketches, merges and models. Each takes and returns DataFrames."""
