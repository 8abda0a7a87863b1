"""Operators for preparing language-model training data at scale, each a Spark job over DataFrames."""
