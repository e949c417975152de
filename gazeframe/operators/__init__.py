"""DataFrame transformations. They take tables and thresholds, and do not depend on input paths."""
