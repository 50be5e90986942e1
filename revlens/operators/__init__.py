"""Table-level operators: each takes DataFrames and returns a lazy DataFrame.

- ``ingest``: raw rows to clean typed tables.
- ``sentiment``: tokens, polarity, business and term rankings.
- ``reviews``: review counts, lengths, times and reviewer profiles.
- ``cities``: ratings and review measures per city.
- ``graph``: degrees, reciprocity, components, triangles, PageRank, co-reviews.
- ``quality``: header, body, date, repeat and reference checks.
- ``approx``: sketch-based heavy hitters.
- ``lines``: substring line counts over text tables.
"""
