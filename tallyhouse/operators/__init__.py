"""DataFrame transformations: sales business rules and the generic operators they build on."""
