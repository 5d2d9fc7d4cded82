"""Jobs over named tables, each a function (spark, base_dir) returning a DataFrame."""
