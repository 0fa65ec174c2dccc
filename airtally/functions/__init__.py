"""Column functions shared by the jobs: payload decoding and encoding, name folding and
UTC calendar parts. All but the name folding are built-in Spark expressions."""
