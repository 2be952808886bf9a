"""Payment ingestion (tables, the paginated API, bulk CSV files) and result storage."""
