"""Jobs that modify a warehouse. Each stages its tables and then publishes them atomically."""
