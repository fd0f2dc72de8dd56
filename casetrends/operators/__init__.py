"""DataFrame-to-DataFrame operators of the case-report pipeline."""
