"""DataFrame transformations from the published source files to the star schema. None of them performs I/O."""
