"""Column expressions. A missing value is always null, never NaN, and no expression raises on bad data."""
