"""DataFrame operators: filters, table changes, registry folds, history, messages and liveness."""
