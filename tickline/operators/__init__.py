"""DataFrame -> DataFrame operators over ordered event data."""
