"""Tables, chart data and map data derived from the district metrics."""
