"""Jobs that validate the claims and wage feeds and load them into the warehouse."""
