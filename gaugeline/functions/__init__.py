"""Column-expression helpers: payload decoding, time slices, storage rounding."""
