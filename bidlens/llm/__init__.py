"""Preparation of language-model training data: one module per operator, each over whole Spark tables."""
