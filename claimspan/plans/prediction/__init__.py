"""Jobs that train long-spell prediction models on the earlier cohort and score the later cohort."""
