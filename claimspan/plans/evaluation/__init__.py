"""Jobs that evaluate scored test sets from any model."""
