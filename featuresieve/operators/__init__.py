"""DataFrame-in, DataFrame-out building blocks of feature selection."""
