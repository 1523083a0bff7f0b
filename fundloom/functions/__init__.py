"""Column expressions: codes, wildcards, dates, bands and text clean-up."""
