"""Writers and JSON encoders for match records and reports."""
