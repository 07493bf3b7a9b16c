"""Column expressions for text, timestamps and shipment records."""
