"""Plans: the table builds, checks, reports and loads of the warehouse, written over DataFrames."""
