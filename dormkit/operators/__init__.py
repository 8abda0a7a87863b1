"""DataFrame-to-DataFrame operators: reports, validations, ordering and quantiles."""
