"""DataFrame -> DataFrame operators of the trade analytics."""
