"""DataFrame transformations that neither read source tables nor publish outputs."""
