"""DataFrame -> DataFrame building blocks for change feeds, key ranges, profiles and comparisons."""
