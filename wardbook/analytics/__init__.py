"""Dashboard extracts and analyses built on the discharges fact table."""
