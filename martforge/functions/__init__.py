"""Native column expressions for cleaning, parsing, rounding, tiering and formatting."""
