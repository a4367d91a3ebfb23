"""DataFrame-to-DataFrame building blocks of the jobs (projections, sampling, dictionaries, joins, model, reports)."""
