"""Models, reports and check suites, each a function of DataFrames."""
