"""Silver: typed, cleaned and deduplicated lab results and stock reports."""
