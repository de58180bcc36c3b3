"""Column expressions: tokens, keys, text cleaning, dates, bands and arrays.
Everything here is a built-in Spark expression and stays inside codegen."""
