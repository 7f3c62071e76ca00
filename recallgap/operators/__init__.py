"""DataFrame-to-DataFrame transformations. Each requires only the columns it reads."""
