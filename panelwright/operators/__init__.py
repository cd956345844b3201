"""DataFrame -> DataFrame building blocks of the panel pipeline."""
