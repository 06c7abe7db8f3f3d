"""DataFrame-to-DataFrame steps: cleaning, loading, keys, checks, profiles and reports."""
