"""Column functions: exact decimals, the protobuf wire format, keys and JSON."""
