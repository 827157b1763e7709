"""Jobs that prepare results for release under the disclosure rules."""
