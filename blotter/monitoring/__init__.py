"""Monitor deployments of the report job using their control messages and bucket listings."""
