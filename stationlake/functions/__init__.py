"""Native Spark SQL column expressions, independent of session time zone and ANSI mode."""
