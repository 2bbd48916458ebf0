"""Models, marts, analytical queries and reports, as lazy DataFrames."""
