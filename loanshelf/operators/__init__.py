"""DataFrame operators of the circulation jobs, one module per subject."""
