"""Column expressions built from Spark's own functions: parsing rules, geohash cells, identities and taggers."""
