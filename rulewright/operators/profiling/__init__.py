"""Column profiling: sampling, value counts, type inference, and exact and approximate metrics."""
