"""Where data comes from and goes to: landed tables, CSV files and layer storage."""
