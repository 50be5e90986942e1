"""Named jobs over a folder of raw tables, and the table loader they share."""
