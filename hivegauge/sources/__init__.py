"""Parse raw inputs into typed rows: CSV exports, scoring requests and model folders."""
