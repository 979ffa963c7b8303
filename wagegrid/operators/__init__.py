"""DataFrame -> DataFrame building blocks: statistics, salary reports, profiling,
cleaning and the regression pipeline."""
