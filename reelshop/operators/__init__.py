"""DataFrame -> DataFrame operators over the shop schema."""
