"""DataFrame operators of the billing workload, grouped by domain."""
