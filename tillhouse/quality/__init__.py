"""Read-only diagnostics for deliveries, the object store and the warehouse."""
