"""Reports and indicators computed from cleaned or geocoded registers."""
