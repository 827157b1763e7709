"""Jobs that prepare labels and features for predicting long spells."""
