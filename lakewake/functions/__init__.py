"""Column expressions for message framing, Avro, CSV fields, timestamps, money and WAL positions."""
