"""Column-expression building blocks shared by batch and streaming plans."""
