"""DataFrame transformations and model fitting. These operators do not write output."""
