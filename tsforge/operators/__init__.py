"""DataFrame -> DataFrame operators over event tables and keyed series."""
