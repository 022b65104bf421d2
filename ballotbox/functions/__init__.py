"""Column-level functions: protobuf codec, text parsing and the survey's constants."""
