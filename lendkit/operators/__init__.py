"""DataFrame operators: relational steps, profiling, fills, encodings and ROC area."""
