"""Multi-table jobs: the view catalog, the season summary and the by-year layout."""
