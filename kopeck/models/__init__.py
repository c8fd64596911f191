"""Statistical models, trained and applied on the cluster with DataFrames and MLlib."""
