"""Column expressions: bands, region codes, CSV fields, exact arithmetic and name normalisation."""
