"""DataFrame operators shared by the pipelines."""
