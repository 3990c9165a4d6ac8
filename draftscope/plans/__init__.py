"""End-to-end queries, each a function of a Spark session and a table folder."""
