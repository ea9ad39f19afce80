"""DataFrame transformations shared by the jobs, metrics and models."""
