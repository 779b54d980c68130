"""DataFrame transformations. The jobs in `plans` chain them and persist the results."""
