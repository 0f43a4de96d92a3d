"""The jobs, one module per workload."""
