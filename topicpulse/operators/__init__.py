"""DataFrame -> DataFrame operators of the engine, shared by batch and streaming plans."""
