"""Jobs that modify a warehouse or publish results. Each job commits its output atomically."""
