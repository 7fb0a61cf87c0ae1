"""Jobs that modify a warehouse: source loads, mart builds, publishing and the refresh."""
