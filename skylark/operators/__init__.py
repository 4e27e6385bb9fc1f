"""DataFrame operators: windows, ranking, text statistics, sample statistics, keywords."""
