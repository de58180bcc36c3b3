"""Table operators: each takes and returns DataFrames and builds one logical plan."""
