"""Column-level helpers: window specs, null-safe arithmetic, statistics, random draws."""
