"""Producer that flattens web responses into user records and publishes them to a topic."""
