"""Reading tables and topics; writing lake tables, histories and upserts."""
