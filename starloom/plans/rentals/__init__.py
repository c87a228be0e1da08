"""The rentals warehouse: scraped hosts, listings and availability, loaded into a snowflake schema."""
