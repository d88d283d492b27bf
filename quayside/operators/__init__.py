"""DataFrame-to-DataFrame operators of the labour pool."""
