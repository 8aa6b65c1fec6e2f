"""Helper functions shared by the operators. All use built-in Spark expressions rather than UDFs."""
