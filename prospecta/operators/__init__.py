"""DataFrame -> DataFrame steps of the lead pipeline."""
