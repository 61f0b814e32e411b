"""DataFrame operators: normalisation, compression, spatial join, checks."""
