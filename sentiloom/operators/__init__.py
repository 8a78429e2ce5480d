"""DataFrame operators: features, model, metrics and counters."""
