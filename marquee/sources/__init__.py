"""Reading inputs, staging intermediate tables and exchanging CSV files."""
