"""DataFrame operators of the decision run, grouped by stage."""
