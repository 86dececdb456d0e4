"""DataFrame -> DataFrame operators shared by the report plans."""
