"""DataFrame transformations for validation, warehouse tables and metrics."""
