SELECT * FROM rate_changes
