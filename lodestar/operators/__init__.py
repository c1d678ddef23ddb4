"""DataFrame building blocks used by the jobs in ``lodestar.plans``."""
