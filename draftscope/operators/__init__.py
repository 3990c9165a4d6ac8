"""DataFrame operators that the queries compose."""
