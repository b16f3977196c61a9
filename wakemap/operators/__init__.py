"""DataFrame transformations for rasterising, aggregating and analysing tracks, position fixes and pixels."""
