"""DataFrame -> DataFrame operators. Inputs are expected once per key (see sources.tables)."""
