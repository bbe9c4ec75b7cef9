"""The county, facility and payer dimensions."""
