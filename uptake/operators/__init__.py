"""DataFrame-to-DataFrame operators of the adoption pipeline."""
