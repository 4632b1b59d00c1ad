"""Data quality checks for issues the collectors never fail on, such as missing or wrong prices."""
