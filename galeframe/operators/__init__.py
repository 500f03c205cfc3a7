"""DataFrame -> DataFrame operators: features, datasets, evaluation, ensembles, runs, power, store."""
