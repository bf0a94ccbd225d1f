"""DataFrame → DataFrame operators; each chains with ``DataFrame.transform``."""
