"""Reports, data quality checks and statistical models, implemented as DataFrame transformations."""
